"""Request tables: validation of scoring requests and the text chain.

The text chain is clean -> six checksum features -> threshold. Its features
are normalised to sum to one, so with the default threshold of 0.5 every
text is labelled positive: the chain is a plumbing check, not a sentiment
model. Both knobs are parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.functions.records import is_json_object, json_member_text, vector_check
from weftgraph.functions.text import checksum_features, clean_text
from weftgraph.session import fresh_dir
from weftgraph.sources.tables import read_table

THRESHOLD = 0.5


def threshold_label(values: Column, threshold: float = THRESHOLD) -> Column:
    """'positive' when the values sum to at least ``threshold``, else
    'negative'; null for a null list or one holding a null or NaN."""
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    broken = F.exists(values, lambda v: v.isNull() | F.isnan(v))
    return (F.when(values.isNull() | broken, F.lit(None).cast("string"))
            .when(total >= threshold, F.lit("positive")).otherwise(F.lit("negative")))


def validate_requests(requests: DataFrame, member: str = "features", length: int = 4) -> DataFrame:
    """One row per distinct request: ``request_id, accepted, features, reason``
    plus the raw ``body`` (for quarantine) and ``replica``/``received_at``."""
    accepted, values, reason = vector_check(F.col("body"), member, length)
    checked = requests.select("request_id", "received_at", *[c for c in ["replica"] if c in requests.columns],
                              accepted.alias("accepted"), values.alias("features"), reason.alias("reason"), "body")
    return checked.dropDuplicates(["request_id"])


def text_chain(requests: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Text chain over JSON bodies, one row per distinct request:
    ``request_id, received_at, is_object, cleaned, features, prediction,
    body``. The text member is used when a string, a number becomes its JSON
    text, and a missing or null member is empty text."""
    body = F.col("body")
    obj = is_json_object(body)
    text = F.coalesce(json_member_text(body, "text"), F.lit(""))
    chained = (requests.select("request_id", "received_at", obj.alias("is_object"),
                               F.when(obj, clean_text(text)).alias("cleaned"), "body")
               .dropDuplicates(["request_id"]))
    features = F.when(F.col("is_object"), checksum_features("cleaned"))
    return (chained.withColumn("features", features)
            .withColumn("prediction", threshold_label(F.col("features"), threshold)))


def _status(accepted: Column) -> Column:
    return F.when(accepted, F.lit("accepted")).otherwise(F.lit("quarantined"))


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate scoring requests in one pass over the input.

    The checked rows are written once, partitioned by ``status``:
    ``status=accepted`` holds the typed features, ``status=quarantined`` the
    rejected rows with their raw body and reason. The result is read back
    from that table, so the requests are not validated a second time.
    """
    checked = validate_requests(read_table(spark, tables_dir, "predict_requests"))
    out = fresh_dir(spark, "request_validation")
    split = checked.select("request_id", "received_at", "accepted", "features", "reason",
                           F.when(~F.col("accepted"), F.col("body")).alias("body"),
                           _status(F.col("accepted")).alias("status"))
    split.write.partitionBy("status").parquet(out)
    return spark.read.schema(split.schema).parquet(out).select("request_id", "accepted", "features", "reason")


def text_inference_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the text chain over logged text requests in one pass.

    Results go to ``status=accepted`` and bodies that are not JSON objects,
    raw, to ``status=quarantined`` of one table written once; the accepted
    part is read back as the result.
    """
    chained = text_chain(read_table(spark, tables_dir, "text_requests"))
    out = fresh_dir(spark, "text_inference")
    split = chained.select("request_id", "received_at", "cleaned", "features", "prediction",
                           F.when(~F.col("is_object"), F.col("body")).alias("body"),
                           _status(F.col("is_object")).alias("status"))
    split.write.partitionBy("status").parquet(out)
    accepted = spark.read.schema(split.schema).parquet(out).where(F.col("status") == "accepted")
    return accepted.select("request_id", "cleaned", "features", "prediction")


def threshold_classify(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Label each training feature vector by its sum against ``threshold``."""
    rows = read_table(spark, tables_dir, "training_rows").dropDuplicates(["row_id"])
    return rows.select("row_id", threshold_label(F.col("features"), threshold).alias("prediction"))


def question_checksum_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six checksum features of each question's raw text."""
    questions = read_table(spark, tables_dir, "questions")
    return questions.select("question_id", checksum_features("question").alias("features"))
