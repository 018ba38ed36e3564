"""Streaming jobs that consume the forecast log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from swellcast.functions.dates import utc_date, week_start
from swellcast.functions.display import ALERT_LEVEL, risk_band
from swellcast.functions.formulas import double, finite_or_null
from swellcast.operators.features import get_latest_stored_rows
from swellcast.operators.forecast_log import RECENCY_COLUMNS, deduplicate_forecasts
from swellcast.operators.metrics import ERROR
from swellcast.operators.skew import salted_join
from swellcast.runtime import BROADCAST_ROW_THRESHOLD, cached
from swellcast.schema import ASSET, BAR_KEY, DATE, LABEL, SCORE
from swellcast.sources.keyed_table import KeyedTable
from swellcast.streaming.job import StreamJob


class RiskBoardJob(StreamJob):
    """Tracks each asset's current risk band and whether it has just crossed the alert threshold.

    Each row stores the deduplicated forecasts for its asset's two latest dates. Older dates can
    never affect the result, so a merge needs only those two forecasts and the new batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = ALERT_LEVEL
    ) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/board", [ASSET])
        self.threshold = threshold

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        fields = [DATE, *RECENCY_COLUMNS, SCORE]
        forecasts = batch_df.select(ASSET, *fields)
        if self.table.exists_before(version):
            board_df = self.table.read(version - 1, only=batch_df.select(ASSET))
            forecasts = board_df.selectExpr(ASSET, "inline(latest)").unionByName(
                forecasts
            )
        threshold = double(self.threshold)
        score = f"latest[0].{SCORE}"
        prev_score = f"get(latest, 1).{SCORE}"
        crossed = f"({score} >= {threshold}) IS TRUE AND ({prev_score} >= {threshold}) IS NOT TRUE"
        updates_df = (
            get_latest_stored_rows(
                deduplicate_forecasts(forecasts, [*RECENCY_COLUMNS, SCORE]), 2
            )
            .groupBy(ASSET)
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct({', '.join(fields)})), false) AS latest"
                )
            )
            .selectExpr(
                ASSET,
                f"latest[0].{DATE} AS {DATE}",
                f"{score} AS {SCORE}",
                f"{risk_band(score)} AS risk_band",
                f"get(latest, 1).{DATE} AS previous_date",
                f"{prev_score} AS previous_volatility",
                f"{crossed} AS new_breach",
                "latest",
            )
        )
        self.table.upsert(updates_df, version)

    def result(self) -> DataFrame:
        return self.table.read().drop("latest")


class ForecastErrorsJob(StreamJob):
    """Aggregates forecast errors by model release and scoring week against stored ``labels``.

    Stateful deduplication processes each ``forecast_id`` once, however late a duplicate arrives.
    The table stores running totals that each batch adds to.
    """

    def __init__(self, spark: SparkSession, folder: str, labels: DataFrame) -> None:
        super().__init__(spark, folder)
        self.keys = ["model_name", "week_start"]
        self.table = KeyedTable(spark, f"{folder}/errors", self.keys)
        self.labels = labels.select(*BAR_KEY, LABEL)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        week_expr = f"{week_start(utc_date('scored_at'))} AS week_start"
        return (
            stream_df.filter(f"{finite_or_null(SCORE)} IS NOT NULL")
            .selectExpr("forecast_id", "model_name", week_expr, *BAR_KEY, SCORE)
            .dropDuplicates(["forecast_id"])
        )

    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        metric_exprs = {
            "n": "1L",
            "error_sum": ERROR,
            "absolute_sum": f"abs({ERROR})",
            "square_sum": f"{ERROR} * {ERROR}",
        }
        # Caching also consumes every partition in full, which is required to commit its state.
        with cached(batch_df) as cached_df:
            metrics_df = self._with_labels(cached_df).selectExpr(
                *self.keys,
                *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
            )
            if self.table.exists_before(version):
                prev_totals_df = self.table.read(
                    version - 1, only=cached_df.select(*self.keys)
                )
                metrics_df = prev_totals_df.unionByName(metrics_df)
            sum_exprs = (F.expr(f"sum({name}) AS {name}") for name in metric_exprs)
            self.table.upsert(metrics_df.groupBy(*self.keys).agg(*sum_exprs), version)

    def result(self) -> DataFrame:
        """Return the sample count, ``bias``, ``mae`` and ``rmse`` per model release and week."""
        return self.table.read().selectExpr(
            *self.keys,
            "n",
            "error_sum / n AS bias",
            "absolute_sum / n AS mae",
            "sqrt(square_sum / n) AS rmse",
        )

    def _with_labels(self, forecasts: DataFrame) -> DataFrame:
        """Join labels in the batch's date range, broadcasting small batches to avoid a shuffle."""
        count, start, end = forecasts.selectExpr(
            "count(*)", f"min({DATE})", f"max({DATE})"
        ).first()
        labels = self.labels.filter(col(DATE).between(start, end))
        if count <= BROADCAST_ROW_THRESHOLD:
            return labels.join(broadcast(forecasts), BAR_KEY)
        return salted_join(forecasts, labels, BAR_KEY, "forecast_id")
