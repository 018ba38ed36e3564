"""End-to-end jobs: each reads its inputs, runs operators and writes an output folder."""
