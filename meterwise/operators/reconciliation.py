"""One outcome for every landed trip row, by landing date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.config import EXACT_CONFIG, EtlConfig
from meterwise.operators.cleaning import cast_trip_records, invalid_reason
from meterwise.operators.outliers import exact_quantile
from meterwise.session import materialize


def reconcile_landed_rows(raw: DataFrame, config: EtlConfig = EXACT_CONFIG) -> DataFrame:
    """Rows and raw fares per landing date and outcome of the transform.

    Of equal rows one is judged and the others are 'duplicate'.  The judged row
    is left out for the first validity rule it breaks, as 'fare_not_a_number' or
    'fare_outlier', or it is 'published'.  Fails if the outcomes of any date do not
    add up to its landed rows.
    """
    date = F.to_date("landed_at").alias("landed_date")
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("raw_fare", F.col("fare_amount"))
    judged = cast_trip_records(copies).select(date, "copies", "raw_fare", "fare_amount", invalid_reason(config).alias("reason"))
    judged = materialize(judged, "judged-rows")
    _, cutoff = exact_quantile(judged.where("reason IS NULL"), "fare_amount", config.fare_quantile)
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.isnan("fare_amount"), F.lit("fare_not_a_number"))
        .when(F.col("fare_amount") > F.lit(cutoff).cast("float"), F.lit("fare_outlier"))
        .otherwise(F.lit("published"))
    )
    fare = F.when(F.isnan("raw_fare"), 0.0).otherwise(F.coalesce("raw_fare", F.lit(0.0)))
    per_outcome = judged.groupBy("landed_date", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("judged"), F.sum(fare).alias("judged_fare"),
        F.sum(F.col("copies") - 1).alias("others"), F.sum(fare * (F.col("copies") - 1)).alias("others_fare"))
    both = F.explode(F.array(
        F.struct("outcome", F.col("judged").alias("trip_rows"), F.col("judged_fare").alias("fare_sum")),
        F.struct(F.lit("duplicate").alias("outcome"), F.col("others").alias("trip_rows"), F.col("others_fare").alias("fare_sum"))))
    result = per_outcome.select("landed_date", both.alias("r")).where("r.trip_rows > 0").groupBy(
        "landed_date", "r.outcome").agg(F.sum("r.trip_rows").alias("trip_rows"), F.sum("r.fare_sum").alias("fare_sum"))
    result = materialize(result, "landed-row-outcomes")
    check_outcomes(result, raw)
    return result


def check_outcomes(outcomes: DataFrame, raw: DataFrame) -> None:
    """Raise if the outcomes of a landing date do not add up to the rows that landed on it."""
    landed = raw.groupBy(F.to_date("landed_at").alias("landed_date")).agg(F.count(F.lit(1)).alias("landed"))
    counted = outcomes.groupBy(F.col("landed_date").alias("_date")).agg(F.sum("trip_rows").alias("counted"))
    compared = landed.join(counted, F.col("landed_date").eqNullSafe(F.col("_date")), "full")
    wrong = compared.where(~F.col("landed").eqNullSafe(F.col("counted"))).orderBy("landed_date").first()
    if wrong:
        raise ValueError(f"{wrong['landed'] or 0} rows landed on {wrong['landed_date'] or wrong['_date']}, "
                         f"but {wrong['counted'] or 0} have an outcome")
