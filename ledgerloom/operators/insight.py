"""Learned and statistical views for the treasurer: type suggestions, unusual rows, a forecast.

* ``suggest_transaction_type`` fits a multinomial naive Bayes model (Spark ML) on rows with a known
  type, from description words plus coarse amount, sign and member-count tokens, and suggests a
  type for rows whose type is unknown or missing. Training is a distributed aggregation per label.
* ``flag_unusual_transactions`` marks rows with an amount far from their type's median (robust
  spread from sketched quantiles), an unknown type, members not on the roster, a self-transfer,
  or a date far behind the rows appended around it (back-dated entries).
* ``forecast_bank_balance`` fits a linear trend to weekly closing balances and extends it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import TOTAL
from ledgerloom.operators.postings import is_transfer
from ledgerloom.operators.timeline import daily_bank_balance
from ledgerloom.schema import TRANSACTION_TYPES

# Size of the hashed token space of the type model.
TYPE_MODEL_FEATURES = 1 << 16
# Additive smoothing of the naive Bayes model.
TYPE_MODEL_SMOOTHING = 1.0


def type_tokens() -> Column:
    """Words of the description (lower-cased letters and digits) plus coarse numeric tokens: the
    amount's order of magnitude in quarter decades, its sign, and how many members are listed."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col("description"), F.lit(""))), r"[^\p{L}\p{N}]+"),
                     lambda w: F.length(w) >= 2)
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    magnitude = F.floor(F.log10(F.abs(amount) + F.lit(1.0)) * 4).cast("int")
    listed = F.size(F.coalesce(F.col("scout_ids"), F.array().cast("array<bigint>")))
    members = F.when(listed == 0, "0").when(listed == 1, "1").otherwise("many")
    ends = F.when(F.col("from_scout_id").isNotNull() | F.col("to_scout_id").isNotNull(), "yes") \
        .otherwise("no")
    extra = F.array(F.concat(F.lit("~mag"), magnitude.cast("string")),
                    F.when(amount < 0, F.lit("~neg")).otherwise(F.lit("~pos")),
                    F.concat(F.lit("~members"), members),
                    F.concat(F.lit("~ends"), ends))
    return F.concat(words, extra)


def _known_type() -> Column:
    return F.col("transaction_type").isin(*TRANSACTION_TYPES)


def fit_type_model(typed_rows: DataFrame) -> PipelineModel:
    """Fit the type model on rows whose type is one of the known seven."""
    train = typed_rows.where(_known_type()).select("transaction_type",
                                                   type_tokens().alias("tokens"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="transaction_type", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=TYPE_MODEL_FEATURES),
        NaiveBayes(smoothing=TYPE_MODEL_SMOOTHING, modelType="multinomial"),
    ])
    return pipeline.fit(train)


def apply_type_model(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Suggested type and its probability for each row (columns ``suggested_type``,
    ``confidence``)."""
    labels = model.stages[0].labels
    scored = rows.withColumn("tokens", type_tokens())
    for stage in model.stages[1:]:
        # The label indexer is left out: rows being scored have no known label.
        scored = stage.transform(scored)
    named = IndexToString(inputCol="prediction", outputCol="suggested_type", labels=labels)
    out = named.transform(scored)
    return out.withColumn("confidence", F.array_max(
        vector_to_array(F.col("probability")))).drop("tokens", "features", "rawPrediction",
                                                      "probability", "prediction")


def suggest_transaction_type(ledger: DataFrame) -> DataFrame:
    """Rows whose trimmed type is unknown or missing, with a suggested type and its probability."""
    model = fit_type_model(ledger)
    unknown = ledger.where(~F.coalesce(_known_type(), F.lit(False)))
    return apply_type_model(model, unknown).select(
        "seq", "transaction_id", "description", "amount", "transaction_type", "suggested_type",
        "confidence")


# A row's amount is unusual when it is this many robust spreads away from its type's median.
OUTLIER_SPREADS = 8.0
# A row is back-dated when dated this many days before the typical date of its neighbours.
BACKDATE_DAYS = 60
# Rows per neighbourhood (consecutive append positions) used to find the typical date.
NEIGHBOURHOOD_ROWS = 1024
QUANTILE_ACCURACY = 10_000


def flag_unusual_transactions(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows with at least one reason for review, with the sorted reasons and their count.

    What is known of each type is one row a type, sent to all tasks: to join it by type would put
    all rows of a type in one task.
    """
    amount = F.col("amount").cast("double")
    stats = (ledger.where(F.col("amount").isNotNull() & F.col("transaction_type").isNotNull())
             .groupBy("transaction_type")
             .agg(F.percentile_approx(amount, 0.5, QUANTILE_ACCURACY).alias("_median"),
                  F.percentile_approx(F.abs(amount), 0.5, QUANTILE_ACCURACY).alias("_typical")))
    deviations = (ledger.join(F.broadcast(stats), "transaction_type", "left")
                  .withColumn("_dev", F.abs(amount - F.col("_median"))))
    spread = (deviations.groupBy("transaction_type")
              .agg(F.percentile_approx("_dev", 0.5, QUANTILE_ACCURACY).alias("_mad")))
    block = F.floor(F.col("seq") / NEIGHBOURHOOD_ROWS)
    typical_day = (ledger.where(F.col("date").isNotNull())
                   .groupBy(block.alias("_block"))
                   .agg(F.percentile_approx(F.unix_micros(F.col("date").cast("timestamp")), 0.5,
                                            QUANTILE_ACCURACY).alias("_typical_us")))
    ids = F.concat(F.coalesce(F.col("scout_ids"), F.array().cast("array<bigint>")),
                   F.filter(F.array(F.col("from_scout_id"), F.col("to_scout_id")),
                            lambda x: x.isNotNull()))
    unknown_member_rows = (ledger.select("seq", F.explode(ids).alias("scout_id"))
                           .join(roster.select("scout_id"), "scout_id", "left_anti")
                           .select("seq").distinct().withColumn("_unknown_member", F.lit(True)))
    j = (deviations.join(F.broadcast(spread), "transaction_type", "left")
         .withColumn("_block", block)
         .join(typical_day, "_block", "left")
         .join(unknown_member_rows, "seq", "left"))
    scale = F.greatest(F.col("_mad"), F.col("_typical") * 0.05, F.lit(0.01))
    backdated = (F.unix_micros(F.col("date").cast("timestamp"))
                 < F.col("_typical_us") - F.lit(BACKDATE_DAYS * 86_400_000_000))
    reasons = F.array_compact(F.array(
        F.when(F.col("_dev") > scale * OUTLIER_SPREADS, F.lit("amount_outlier")),
        F.when(F.col("transaction_type").isNull() | ~_known_type(), F.lit("unknown_type")),
        F.when(F.coalesce(F.col("_unknown_member"), F.lit(False)), F.lit("unknown_member")),
        F.when(is_transfer() & (F.col("from_scout_id") == F.col("to_scout_id")),
               F.lit("self_transfer")),
        F.when(F.coalesce(backdated, F.lit(False)), F.lit("back_dated")),
    ))
    out = j.select("seq", "transaction_id", "date", "transaction_type", "amount",
                   F.array_sort(reasons).alias("reasons"))
    return out.where(F.size("reasons") > 0).withColumn("score", F.size("reasons").cast("int"))


def forecast_bank_balance(ledger: DataFrame, weeks: int = 8) -> DataFrame:
    """Closing bank balance forecast for each of the next ``weeks`` weeks.

    Weekly closings (last daily closing of each week, weeks starting Monday) are fitted with a
    least-squares line over week numbers; the forecast extends the line, with a band of two
    residual standard deviations.
    """
    days = daily_bank_balance(ledger)
    week = F.date_trunc("week", F.col("day")).cast("date")
    weekly = days.groupBy(week.alias("week_start")).agg(
        F.max_by("closing", "day").cast("double").alias("closing"))
    idx = F.floor(F.datediff(F.col("week_start"), F.lit("1970-01-05").cast("date")) / 7)
    pts = weekly.withColumn("x", idx.cast("double"))
    slope = pts.agg(F.regr_slope("closing", "x")).scalar()
    intercept = pts.agg(F.regr_intercept("closing", "x")).scalar()
    sd = F.coalesce(pts.agg(F.stddev_pop(F.col("closing") - (slope * F.col("x") + intercept)))
                    .scalar(), F.lit(0.0))
    last = pts.agg(F.max("x").alias("last_x"), F.max("week_start").alias("last_week"))
    out = last.where(F.col("last_x").isNotNull()).select(
        "last_x", "last_week", F.explode(F.sequence(F.lit(1), F.lit(int(weeks)))).alias("step"))
    point = slope * (F.col("last_x") + F.col("step")) + intercept
    return out.select(
        F.col("step").cast("int").alias("week_ahead"),
        F.date_add(F.col("last_week"), F.col("step") * 7).alias("week_start"),
        point.cast(TOTAL).alias("forecast"),
        (point - 2 * sd).cast(TOTAL).alias("low"),
        (point + 2 * sd).cast(TOTAL).alias("high"),
    )
