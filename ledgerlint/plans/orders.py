"""Jobs over already loaded order rows (the ``order_records`` table).

Each public function takes ``(spark, base_dir)``, reads its tables from
``base_dir`` and returns a DataFrame. The rules themselves live in
``ledgerlint.functions`` and ``ledgerlint.operators``; these jobs only pick
the inputs, the grouping and the output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint import contract as K
from ledgerlint.functions import rules as R
from ledgerlint.functions.text import normalize_text
from ledgerlint.operators.aggregates import ZERO_MONEY, paid_money, summarize
from ledgerlint.operators.classify import classify
from ledgerlint.operators.keycount import attach_key_stats
from ledgerlint.operators.money_sum import exact_sum
from ledgerlint.operators.ordering import source_ordinals
from ledgerlint.operators.validate import validate_records
from ledgerlint.session import materialize
from ledgerlint.sources.tables import read_table, spread_small_input

IDENTITY = ["record_id"]


def order_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_small_input(read_table(spark, base_dir, "order_records"))


def validated_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_records(order_records(spark, base_dir))


def classified_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify(order_records(spark, base_dir), IDENTITY)


def consolidate_records(records: DataFrame, identity=IDENTITY) -> DataFrame:
    """Validate, flag and summarize any frame of text records (one summary row)."""
    s = summarize(classify(records, identity))
    return s.select("total_records", "valid_records", "invalid_records", "duplicate_records",
                    "both_records", "paid_total")


# ---------------------------------------------------------------- field rules

def normalize_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business cells trimmed of Unicode whitespace; email and status lower-cased."""
    df = order_records(spark, base_dir)
    return df.select(
        "record_id",
        *[normalize_text(F.col(f), lowercase=f in ("email", "status")).alias(f) for f in K.BUSINESS_FIELDS],
    )


def check_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """The required fields missing in each record, in field order."""
    df = order_records(spark, base_dir)
    missing = [
        F.when(R.is_missing(F.when(F.col(f).isNotNull(), F.lit("text")), normalize_text(F.col(f))), F.lit(f))
        for f in K.REQUIRED_FIELDS
    ]
    return df.select("record_id", F.array_compact(F.array(*missing)).alias("missing"))


def check_email(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated_orders(spark, base_dir)
    return v.select("record_id", F.col("email_n").alias("email"),
                    F.col("e_email").isNull().alias("email_ok"))


def check_status(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated_orders(spark, base_dir)
    s = F.col("status_n")
    return v.select("record_id", s.alias("status"),
                    F.when(s.isNull() | (s == ""), F.lit(None).cast("boolean"))
                    .otherwise(s.isin(*K.VALID_STATUSES)).alias("status_ok"))


def parse_date(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated_orders(spark, base_dir)
    err = F.when(F.col("e_order_date.code") == K.CODE_INVALID_DATE, F.col("e_order_date.message"))
    return v.select("record_id", F.col("order_date_value").alias("order_date"), err.alias("date_error"))


def parse_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated_orders(spark, base_dir)
    err = F.when(F.col("e_amount.code") == K.CODE_INVALID_AMOUNT, F.col("e_amount.message"))
    return v.select("record_id", "amount_text", "amount_value", err.alias("amount_error"))


def amount_parses(amount: str = "amount"):
    """Cheap row filter equal to 'amount_text is not null' for text cells.

    Filtering on the derived column itself would let Catalyst copy the whole
    rounding expression into the filter; this tests only the trimmed shape.
    """
    t = normalize_text(F.col(amount))
    return (t != "") & R.amount_shape_ok(t)


def check_non_negative(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated_orders(spark, base_dir).where(amount_parses())
    neg = F.coalesce(F.col("e_amount.code") == K.CODE_NEGATIVE_AMOUNT, F.lit(False))
    return v.select("record_id", neg.alias("negative"),
                    F.when(neg, F.lit(K.MSG_AMOUNT_NEGATIVE)).alias("error"))


def validate_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated_orders(spark, base_dir)
    return v.select("record_id", "errors", "error_count")


def format_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated_orders(spark, base_dir)
    return v.select("record_id", R.format_errors(F.col("errors")).alias("validation_errors"))


def format_money(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated_orders(spark, base_dir).where(amount_parses())
    return v.select("record_id", F.col("amount_text").alias("money_text"))


# ------------------------------------------------------- duplicates and classes

def flag_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    c = classified_orders(spark, base_dir)
    return c.select("record_id", "dup_key", "occurrences", "is_duplicate")


def classify_records(spark: SparkSession, base_dir: str) -> DataFrame:
    c = classified_orders(spark, base_dir)
    return c.select("record_id", "is_invalid", "is_duplicate", "is_valid")


def source_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinal of every record in the report's source order."""
    return source_ordinals(order_records(spark, base_dir))


EXTRA_COLS = list(K.ORDER_RECORD_EXTRAS)
LINEAGE_COLS = ["source_file", "source_sheet", "source_row"]


def valid_view(c: DataFrame, ordinals: DataFrame) -> DataFrame:
    v = c.where("is_valid").join(ordinals, on="record_id", how="inner")
    return v.select(
        "record_id", "ordinal",
        F.col("order_id_n").alias("order_id"), F.col("customer_name_n").alias("customer_name"),
        F.col("email_n").alias("email"), F.col("order_date_value").alias("order_date"),
        F.col("amount_text").alias("amount"), F.col("status_n").alias("status"),
        *EXTRA_COLS, *LINEAGE_COLS,
    )


def _text_view(c: DataFrame) -> list:
    return [
        "record_id",
        *[F.col(f"{f}_n").alias(f) for f in K.BUSINESS_FIELDS],
        *EXTRA_COLS, *LINEAGE_COLS,
        R.format_errors(F.col("errors")).alias("validation_errors"),
    ]


def invalid_view(c: DataFrame) -> DataFrame:
    return c.where("is_invalid").select(*_text_view(c), "is_duplicate")


def duplicate_view(c: DataFrame) -> DataFrame:
    return c.where("is_duplicate").select(*_text_view(c), "is_invalid")


def valid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, unique records with normalized values and their source-order ordinal."""
    df = order_records(spark, base_dir)
    return valid_view(classify(df, IDENTITY), source_ordinals(df))


def invalid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return invalid_view(classified_orders(spark, base_dir))


def duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_view(classified_orders(spark, base_dir))


# ----------------------------------------------------------------- aggregates

def paid_total(spark: SparkSession, base_dir: str) -> DataFrame:
    s = summarize(classified_orders(spark, base_dir))
    return s.select("paid_total", "paid_records")


def summary(spark: SparkSession, base_dir: str) -> DataFrame:
    s = summarize(classified_orders(spark, base_dir))
    return s.select("total_records", "valid_records", "invalid_records", "duplicate_records", "paid_total")


def consolidate_loaded_orders_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return consolidate_records(order_records(spark, base_dir))


def report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report as it stood at each month end, and what later repeats have taken back since.

    A record is valid at most from its own month until the month in which its ID comes a
    second time. So one pass gives every month's report: loads are counted per ID and
    month, then per span of months, and only these few spans are spread over the months.
    """
    v = validated_orders(spark, base_dir).select(
        "dup_key", "is_invalid", F.trunc("loaded_at", "month").alias("month"),
        F.when(~F.col("is_invalid") & (F.col("status_n") == "paid"), F.col("amount_text")).alias("paid"))
    loads = v.groupBy("dup_key", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_invalid").alias("invalid"), F.min("paid").alias("paid"))
    # An ID has one entry per month, so its list stays short however often it was loaded.
    by_month = F.array_sort(F.collect_list(F.struct("month", "n", "invalid", "paid")))
    ids = loads.groupBy("dup_key").agg(by_month.alias("in_months"))
    first, second = F.col("in_months")[0], F.try_element_at("in_months", F.lit(2))
    repeated = F.when(F.col("dup_key").isNotNull(), F.when(first["n"] > 1, first["month"]).otherwise(second["month"]))
    e = ids.select("dup_key", repeated.alias("repeated"), F.inline("in_months"))
    alone = F.col("repeated").isNull() | (F.col("month") < F.col("repeated"))
    is_valid = F.col("dup_key").isNotNull() & alone & (F.col("invalid") == 0)
    spans = materialize(e.select(
        F.col("month").alias("since"),
        F.when(F.col("repeated").isNotNull(), F.greatest("month", "repeated")).alias("repeated"),
        "n", "invalid", is_valid.cast("int").alias("valid"), F.when(is_valid, F.col("paid")).alias("paid")))

    span = ["since", "repeated"]
    last = F.lit(spans.agg(F.max("since")).first()[0]).cast("date")
    month = F.explode(F.sequence("since", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    counts = spans.groupBy(*span).agg(*[F.sum(c).alias(c) for c in ("n", "invalid", "valid")]).select(month, "*")
    money = exact_sum(spans, span, "paid", "paid").select(month, "*")
    taken_back = F.col("repeated") > F.col("month")
    standing = F.col("repeated").isNull() | taken_back

    def total(value: str, where=F.lit(True)):
        return F.coalesce(F.sum(F.when(where, F.col(value))), F.lit(0)).cast("bigint")

    out = counts.groupBy("month").agg(
        total("n").alias("total_records"), total("valid", standing).alias("valid_records"),
        total("invalid").alias("invalid_records"),
        total("n", F.col("repeated") <= F.col("month")).alias("duplicate_records"),
        total("valid", taken_back).alias("retracted_records"))
    for name, where in (("paid_total", standing), ("retracted_total", taken_back)):
        out = out.join(exact_sum(money.where(where), ["month"], "paid", name), on="month", how="left")
    return out.fillna(ZERO_MONEY, ["paid_total", "retracted_total"]).select(
        "month", "total_records", "valid_records", "invalid_records", "duplicate_records", "paid_total",
        "retracted_records", "retracted_total")


def error_counts_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per field and error code, with their share of all records."""
    v = validated_orders(spark, base_dir)
    per_code = (
        v.select(F.explode("errors").alias("e"))
        .groupBy(F.col("e.field").alias("field"), F.col("e.code").alias("code"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    total = v.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    return (
        per_code.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), on="_k")
        .select("field", "code", "records", (F.col("records") / F.col("_n")).alias("share"))
    )


def source_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: counts by class (duplicates judged over all files) and paid money."""
    s = summarize(classified_orders(spark, base_dir), ["source_file"])
    return s.select(
        "source_file", "total_records", "valid_records", "invalid_records", "duplicate_records",
        "paid_total", (F.col("invalid_records") / F.col("total_records")).alias("invalid_share"),
    )


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated_orders(spark, base_dir).where(F.col("dup_key").isNotNull())
    return v.groupBy("dup_key").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("source_file").alias("files"),
        F.count_if("is_invalid").alias("invalid_occurrences"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("occurrences") > 1)


def cross_file_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated IDs spanning two or more files.

    Pre-aggregates to distinct (key, file) pairs first, so a hot key costs one
    row per file in the final shuffle rather than one per record.
    """
    v = validated_orders(spark, base_dir).where(F.col("dup_key").isNotNull())
    per_file = v.groupBy("dup_key", "source_file").agg(F.count(F.lit(1)).alias("n"))
    g = per_file.groupBy("dup_key").agg(
        F.array_sort(F.collect_list("source_file")).alias("files"),
        F.sum("n").alias("occurrences"),
    )
    return g.where(F.size("files") >= 2)


def conflicting_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated IDs whose records disagree on customer, amount or status.

    Equal records are counted first: each distinct count has to hold all rows once more, so
    this keeps a task that reads a large part of the table from holding four copies of it.
    """
    v = validated_orders(spark, base_dir).where(F.col("dup_key").isNotNull())
    def present(col):
        return F.when(F.col(col) != "", F.col(col)).alias(col)
    alike = v.groupBy("dup_key", present("customer_name_n"), "amount_text", present("status_n")).agg(
        F.count(F.lit(1)).alias("n"))
    g = alike.groupBy("dup_key").agg(
        F.sum("n").alias("occurrences"),
        F.count_distinct("customer_name_n").alias("distinct_customers"),
        F.count_distinct("amount_text").alias("distinct_amounts"),
        F.count_distinct("status_n").alias("distinct_statuses"),
    )
    return g.where((F.col("distinct_customers") > 1) | (F.col("distinct_amounts") > 1)
                   | (F.col("distinct_statuses") > 1))


def records_without_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that duplicate flagging can't judge, as their order ID is missing; found by file, sheet and row."""
    v = validated_orders(spark, base_dir).where(F.col("dup_key").isNull())
    return v.select("record_id", *LINEAGE_COLS, F.lit(None).cast("bigint").alias("occurrences"),
                    F.lit(False).alias("is_duplicate"))


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose content and lineage repeat an earlier load under a new record_id.

    The content key is the SHA-256 of the JSON text of every column but
    record_id and loaded_at: null-aware, and short however long a row is. Per-key first copy and count are joined
    back with the hot-key split, so one huge group of copies stays spread.
    """
    df = order_records(spark, base_dir)
    content = [c for c in df.columns if c not in ("record_id", "loaded_at")]
    keyed = df.select("record_id", "loaded_at",
                      F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256).alias("_content"))
    stats = {"first_record_id": F.min_by("record_id", F.struct("loaded_at", "record_id"))}
    out = attach_key_stats(keyed, "_content", ["record_id"], stats, "copies")
    return out.where((F.col("copies") > 1) & (F.col("record_id") != F.col("first_record_id"))).select(
        "record_id", "first_record_id", "copies")


def paid_by_order_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid money and record counts per order day and status, summed exactly."""
    c = classified_orders(spark, base_dir).where("is_valid")
    keys = [F.col("order_date_value").alias("order_date"), F.col("status_n").alias("status")]
    base = c.select(*keys, "amount_text")
    return exact_sum(base, ["order_date", "status"], "amount_text", "amount_total", "records").select(
        "order_date", "status", "records", "amount_total")


def status_mix_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    c = classified_orders(spark, base_dir).where("is_valid")
    g = c.groupBy(F.trunc("order_date_value", "month").alias("month"),
                  F.col("status_n").alias("status")).agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("month")
    return g.withColumn("share", F.col("records") / F.sum("records").over(w))


def late_loaded_records(spark: SparkSession, base_dir: str) -> DataFrame:
    v = validated_orders(spark, base_dir).where(F.col("order_date_value").isNotNull())
    midnight = F.col("order_date_value").cast("timestamp_ntz")
    # Wall-clock difference of two local timestamps: no session time zone, so
    # a daylight-saving change between them moves nothing.
    secs = F.timestamp_diff("SECOND", midnight, F.col("loaded_at"))
    lag = F.floor(secs / F.lit(86_400)).cast("bigint")
    return v.select("record_id", F.col("order_date_value").alias("order_date"), "loaded_at",
                    lag.alias("lag_days")).where(F.col("lag_days") > 7)


def top_customers_by_paid(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k customers with the largest valid paid totals (a top-k report)."""
    c = classified_orders(spark, base_dir)
    base = c.select(F.col("customer_name_n").alias("customer_name"), paid_money(c).alias("paid"))
    g = exact_sum(base, ["customer_name"], "paid", "paid_total", "paid_records")
    # Exact order of two-place texts: more integer digits first, then the text itself.
    digits = F.length(F.regexp_extract("paid_total", r"^([0-9]+)\.", 1))
    order = [digits.desc(), F.col("paid_total").desc(), F.col("customer_name")]
    top = g.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "customer_name", "paid_total", "paid_records")


def approx_distinct_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate of distinct IDs per file, at 1% relative standard error.

    The sketch of a file with few IDs is small, and a task holds few sketches at a time,
    so any number of files fits.
    """
    v = validated_orders(spark, base_dir)
    return v.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("exact_records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("dup_key", 14)).cast("double").alias("distinct_ids"),
    )


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of valid amounts per status (rank error 0.1%)."""
    c = classified_orders(spark, base_dir).where("is_valid")
    amt = F.col("amount_text").cast("double")
    q = F.percentile_approx(amt, [0.5, 0.9, 0.99], 1000)
    g = c.groupBy(F.col("status_n").alias("status")).agg(
        F.count(F.lit(1)).alias("records"), q.alias("q"))
    return g.select("status", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def quality_by_drop_dir(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record quality per drop folder, matched on exact file name.

    Records are first counted per source_file, so the join to the listing
    moves one row per file rather than one per record.
    """
    c = classified_orders(spark, base_dir)
    per_file = c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("t"), F.count_if("is_valid").alias("v"),
        F.count_if("is_invalid").alias("i"), F.count_if("is_duplicate").alias("d"),
    )
    # A name listed twice in one folder still counts once for that folder.
    listing = read_table(spark, base_dir, "source_files").select("drop_dir", "file_name").distinct()
    j = per_file.join(listing, per_file.source_file == listing.file_name, "left")
    return j.groupBy("drop_dir").agg(
        F.sum("t").alias("total_records"), F.sum("v").alias("valid_records"),
        F.sum("i").alias("invalid_records"), F.sum("d").alias("duplicate_records"),
    )
