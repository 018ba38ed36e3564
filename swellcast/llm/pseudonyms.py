"""Replace PII in text with keyed, format-preserving pseudonyms.

Each value is permuted within its format, so the mapping is deterministic and one-to-one across all
documents, without a lookup table or a shuffle. This module uses only Spark SQL functions and runs
entirely in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from swellcast.llm.columns import with_derived_columns, let
from swellcast.llm.feistel import FeistelCipher, interleave
from swellcast.llm.identifiers import PII_KINDS, PiiKind

# Every PII kind contains one of these characters, and this check is much cheaper than a full match.
_PII_PREFILTER_PATTERN = "[0-9@]"


def pseudonymize(
    docs: DataFrame,
    secret: str,
    kinds: Sequence[PiiKind] = PII_KINDS,
    text_column: str = "text",
) -> DataFrame:
    """Pseudonymize the text column and add ``pii_kinds`` (in text order) and its size, ``n_pii``.

    Valid card, bank account, social security and phone numbers, IP and email addresses and dates
    are replaced; all other text is unchanged. Anyone with access to ``secret`` or to the job's
    query plan can reverse the replacement, so protect both.

    Null and empty texts are returned unchanged with no findings, and long texts are not truncated.
    The result depends only on the text, so duplicate rows get identical results. Empty input gives
    empty output. Existing columns with the same names as the added ones are overwritten.
    """
    cipher = FeistelCipher(secret)
    text = col(text_column)
    pii_pattern = "|".join(kind.pattern for kind in kinds)

    def build_finding(match: Column) -> Column:
        attempts = (_try_pseudonymize(match, kind, cipher) for kind in kinds)
        return coalesce(*attempts, _finding_struct(lit(None).cast("string"), match))

    def rewrite_text(findings: Column) -> Column:
        rewritten = interleave(split(text, pii_pattern), findings["text"])
        return struct(
            rewritten.alias("text"), array_compact(findings["kind"]).alias("kinds")
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        detected_kinds = coalesce(result["kinds"], array().cast("array<string>"))
        return {
            text_column: coalesce(result["text"], text),
            "pii_kinds": detected_kinds,
            "n_pii": size(detected_kinds).cast("long"),
        }

    findings = transform(regexp_extract_all(text, lit(pii_pattern), 0), build_finding)
    return with_derived_columns(
        docs,
        when(text.rlike(_PII_PREFILTER_PATTERN), let(findings, rewrite_text)),
        build_output_columns,
    )


def _finding_struct(kind: Column, text: Column) -> Column:
    return struct(kind.alias("kind"), text.alias("text"))


def _try_pseudonymize(match: Column, kind: PiiKind, cipher: FeistelCipher) -> Column:
    """Return a finding with the pseudonym if ``match`` is valid for ``kind``, otherwise null."""
    pseudonym = when(
        match.rlike(f"^(?:{kind.pattern})$"), kind.pseudonym(match, cipher)
    )
    return let(
        pseudonym,
        lambda value: when(value.isNotNull(), _finding_struct(lit(kind.name), value)),
    )
