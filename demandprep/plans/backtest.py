"""Datasets for modelling: feature rows partitioned for backtest folds, and the sampled extract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from demandprep import schemas
from demandprep.errors import InputError
from demandprep.functions.numeric import total
from demandprep.operators.folds import TEST, TRAIN, assign_folds, place_in_folds
from demandprep.operators.joins import find_orphan_series
from demandprep.operators.sampling import STRATUM_KEY, join_sample
from demandprep.operators.tables import filter_by_values
from demandprep.plans.outputs import FOLDS, OutputSpec, OutputFolder
from demandprep.schemas import SERIES_KEY
from demandprep.session import checkpointed
from demandprep.sources.formats import unsorted_parquet_sink

PERIOD_COLUMN = "period_start"
FOLD_ROWS = OutputSpec(
    "fold_rows",
    StructType([*schemas.FEATURES, StructField(PERIOD_COLUMN, schemas.DATE)]),
    lambda df, path: unsorted_parquet_sink(df, path, [PERIOD_COLUMN]),
)
BACKTEST_SET = OutputSpec(
    "backtest_set",
    StructType(
        [
            *schemas.build_schema(
                **dict.fromkeys(STRATUM_KEY, schemas.STRING), draw_no=schemas.INT
            ),
            *schemas.build_schema(
                date=schemas.DATE, test_fold=schemas.INT, first_train_fold=schemas.INT
            ),
            *(field for field in schemas.FEATURES if field.name != "date"),
        ]
    ),
)


@dataclass(frozen=True)
class FoldDatasets:
    """Training and test rows for all folds, with each row stored only once.

    Rows are partitioned by period, with a boundary wherever a test period starts or ends. Every training
    or test set is then a set of whole partitions, and reading it prunes all others.
    """

    outputs: OutputFolder

    def write(self, features: DataFrame, folds: DataFrame) -> None:
        """Write the feature rows and the fold definitions."""
        self.outputs.write(FOLDS, folds)
        bounds = F.array("train_start", "test_start", F.date_add("test_end", 1))
        cutoffs = {
            row.cut
            for row in self.outputs.read(FOLDS)
            .select(F.explode(bounds).alias("cut"))
            .collect()
        }
        period_starts = (
            F.when(F.col("date") >= cutoff, F.lit(cutoff))
            for cutoff in sorted(cutoffs, reverse=True)
        )
        period = F.coalesce(*period_starts, F.lit(None).cast("date"))
        self.outputs.write(
            FOLD_ROWS, features.withColumn(PERIOD_COLUMN, period), source=FOLDS
        )

    def read(self, fold: int, role: str) -> DataFrame:
        """Read one fold's ``train`` or ``test`` rows, with all feature columns."""
        bounds = filter_by_values(self.outputs.read(FOLDS), fold=fold).first()
        if bounds is None or role not in (TRAIN, TEST):
            raise ValueError(f"there is no {role!r} set of fold {fold}")
        partition_filter = F.col(PERIOD_COLUMN).between(
            bounds[f"{role}_start"], bounds[f"{role}_end"]
        )
        return self.outputs.read(FOLD_ROWS).filter(partition_filter).drop(PERIOD_COLUMN)

    def summary(self) -> DataFrame:
        """Return the row count, date range, complete-row count and total sales per fold, role and series.

        Rows are pre-aggregated per period, so only those totals are duplicated across folds.
        """
        is_complete = F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in schemas.FEATURES.names)
        )
        period_totals = (
            self.outputs.read(FOLD_ROWS)
            .groupBy(*SERIES_KEY, PERIOD_COLUMN)
            .agg(
                F.count("*").alias("row_count"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                F.count_if(is_complete).alias("complete_rows"),
                total("sales").alias("sales_total"),
            )
        )
        return (
            assign_folds(
                period_totals.withColumnRenamed(PERIOD_COLUMN, "date"),
                self.outputs.read(FOLDS),
            )
            .groupBy("fold", "fold_role", *SERIES_KEY)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("complete_rows").alias("complete_rows"),
                F.sum("sales_total").alias("sales_total"),
            )
        )


def write_backtest_set(
    outputs: OutputFolder, features: DataFrame, sample: DataFrame, folds: DataFrame
) -> DataFrame:
    """Write and return the sampled series' feature rows with their fold assignments.

    The fold definitions are written alongside them. Raises `InputError` if a sampled series has no feature rows.
    """
    sampled_df = checkpointed(join_sample(features, sample))
    missing_count = find_orphan_series(sample, sampled_df).count()
    if missing_count:
        raise InputError(
            f"{missing_count} of the selected series are not in the feature table"
        )
    outputs.write(FOLDS, folds)
    backtest_df = place_in_folds(sampled_df, outputs.read(FOLDS)).select(
        *BACKTEST_SET.schema.names
    )
    outputs.write(BACKTEST_SET, backtest_df, source=FOLDS)
    return outputs.read(BACKTEST_SET)
