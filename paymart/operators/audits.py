"""Data-quality reports over staged payments, rates and the published mart.

Each report explains where the mart's numbers come from or where they diverge:
payments dropped for lack of a rate, payments counted twice because of conflicting
rates, ignored amount corrections, re-inserted incomplete keys and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions import converted_amount
from paymart.functions.keys import KEY_AMOUNT, has_null_key, with_key_amount
from paymart.operators.currency import base_rate_lookup, distinct_eligible, rows_without_rate
from paymart.operators.filters import eligible, with_business_date
from paymart.operators.merge import batch_number
from paymart.specs import BASE_CURRENCY, DONE, METRICS, TRANSACTION_COLUMNS, TRANSACTIONS


def missing_rate_report(tx: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Per day and currency, the eligible payments the mart drops for want of a rate."""
    dropped = rows_without_rate(tx, rates, base)
    return dropped.groupBy("transaction_date", "currency_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("account_number_from").alias("n_senders"),
        F.sum("amount").alias("native_amount"),
    )


def double_counted_payments(tx: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Per day and currency, payments counted once per conflicting rate.

    The number of distinct rates of a (currency, day) comes from the small rate
    lookup, so the payments are only counted, never grouped by all their columns.
    """
    lookup = base_rate_lookup(rates, base)
    multi = lookup.groupBy("currency_code", "transaction_date").agg(F.count(F.lit(1)).alias("n_rates"))
    multi = multi.where(F.col("n_rates") >= 2)
    rows = distinct_eligible(tx).select("currency_code", "transaction_date")
    hit = rows.join(multi, ["currency_code", "transaction_date"], "inner")
    return hit.groupBy("transaction_date", "currency_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("n_rates") - 1).cast("bigint").alias("n_extra"),
    )


def amount_conflicts(tx: DataFrame) -> DataFrame:
    """Complete merge keys staged with two or more amounts (NULL counted as one)."""
    key = list(TRANSACTIONS.key)
    complete = tx.where(~has_null_key(key))
    out = complete.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int"))).cast("bigint").alias("n_amounts"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return out.where(F.col("n_amounts") >= 2)


def null_key_duplicates(tx: DataFrame) -> DataFrame:
    """Rows with an incomplete key staged more than once."""
    incomplete = tx.where(has_null_key(list(TRANSACTIONS.key)))
    counted = incomplete.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return counted.where(F.col("n_copies") > 1)


def multi_status_operations(tx: DataFrame, done: str = DONE) -> DataFrame:
    """Operations staged under two or more distinct statuses."""
    ops = tx.where(F.col("operation_id").isNotNull())
    out = ops.groupBy("operation_id").agg(
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.bool_or(F.col("status") == F.lit(done)), F.lit(False)).alias("has_done"),
    )
    return out.where(F.size("statuses") >= 2)


def rate_coverage(rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Per rate day: does the base quote, how many currencies quote into it, conflicts."""
    pairs = rates.groupBy("date_update", "currency_code", "currency_code_with").agg(F.count(F.lit(1)).alias("n"))
    into_base = (F.col("currency_code_with") == F.lit(base)) & (F.col("currency_code") != F.lit(base))
    return pairs.groupBy("date_update").agg(
        F.bool_or(F.col("currency_code") == F.lit(base)).alias("base_quotes"),
        F.count(F.when(into_base, F.lit(1))).alias("n_to_base"),
        F.count(F.when(F.col("n") > 1, F.lit(1))).alias("n_conflicting_keys"),
    )


def incoming_rate_conflicts(good_rates: DataFrame, staged: DataFrame, key=("currency_code", "currency_code_with", "date_update")) -> DataFrame:
    """Keys of an incoming rate file with several rates, and whether already staged."""
    key = list(key)
    conflicts = (
        good_rates.groupBy(*key)
        .agg(
            F.count_distinct("currency_with_div").alias("n_rates"),
            F.min("currency_with_div").alias("min_rate"),
            F.max("currency_with_div").alias("max_rate"),
        )
        .where(F.col("n_rates") >= 2)
    )
    held = staged.select(*key).distinct().withColumn("staged", F.lit(True))
    return conflicts.join(held, key, "left").withColumn("staged", F.coalesce(F.col("staged"), F.lit(False)))


def late_rows_after_publish(inserted: DataFrame, published: DataFrame, done: str = DONE) -> DataFrame:
    """Newly staged completed payments for (day, currency) pairs already published."""
    rows = with_business_date(eligible(inserted, status=done)).where(F.col("transaction_date").isNotNull())
    keys = published.select(
        F.col("date_update").alias("transaction_date"), F.col("currency_from").alias("currency_code")
    ).distinct()
    kept = rows.join(keys, ["transaction_date", "currency_code"], "left_semi")
    return kept.select(*TRANSACTION_COLUMNS, "transaction_date")


def _differs(a: F.Column, b: F.Column, relative: float | None) -> F.Column:
    one_null = a.isNull() != b.isNull()
    if relative is None:
        values = a != b
    else:
        values = F.abs(a - b) > F.lit(relative) * F.greatest(F.abs(a), F.abs(b))
    return one_null | (a.isNotNull() & b.isNotNull() & values)


def metrics_drift(published: DataFrame, recomputed: DataFrame, relative: float = 1e-9) -> DataFrame:
    """Published mart against a recomputation for the published days."""
    days = published.select("date_update").distinct()
    recomputed = recomputed.join(days, "date_update", "left_semi")
    p = published.select(*[F.col(c).alias(("p_" + c) if c not in METRICS.key else c) for c in METRICS.columns]).withColumn("_p", F.lit(True))
    r = recomputed.select(*[F.col(c).alias(("r_" + c) if c not in METRICS.key else c) for c in METRICS.columns]).withColumn("_r", F.lit(True))
    both = p.join(r, list(METRICS.key), "full_outer")
    changed = (
        _differs(F.col("p_amount_total"), F.col("r_amount_total"), relative)
        | _differs(F.col("p_cnt_transactions"), F.col("r_cnt_transactions"), None)
        | _differs(F.col("p_avg_transactions_per_account"), F.col("r_avg_transactions_per_account"), relative)
        | _differs(F.col("p_cnt_accounts_make_transactions"), F.col("r_cnt_accounts_make_transactions"), None)
    )
    state = (
        F.when(F.col("_p").isNull(), F.lit("unpublished"))
        .when(F.col("_r").isNull(), F.lit("vanished"))
        .when(changed, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        "date_update",
        "currency_from",
        F.col("p_amount_total").alias("published_amount_total"),
        F.col("r_amount_total").alias("recomputed_amount_total"),
        F.col("p_cnt_transactions").alias("published_cnt_transactions"),
        F.col("r_cnt_transactions").alias("recomputed_cnt_transactions"),
        state.alias("state"),
    )


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Quarantined lines per source file and reason."""
    return rejected.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("raw_record").alias("n_distinct_records"),
    )


def status_variants(tx: DataFrame, done: str = DONE) -> DataFrame:
    """Per day, statuses that read as ``done`` once case and blanks are ignored.

    The mart counts the exact status only, so rows written ``Done`` or ``done `` are
    silently left out; this shows how many rows and how much native money that is.
    """
    near = F.lower(F.trim(F.col("status"))) == F.lit(done)
    rows = with_business_date(tx.where(near & (F.col("status") != F.lit(done))))
    return rows.groupBy("transaction_date", "status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amount").alias("native_amount"),
    )


def rate_gaps(tx: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Per currency and day with completed payments but no same-day rate into the base:
    the last earlier day that had one (NULL if none) and how many days it lies back.

    An as-of lookup without a range join: the payment days and rate days of a currency
    are unioned and ordered, and a running maximum over the rate days carries the last
    quote forward. One row per (currency, day), so the window holds a currency's
    calendar, never its payments.
    """
    quoted = base_rate_lookup(rates, base).select("currency_code", "transaction_date").distinct()
    days = (
        with_business_date(eligible(tx).select("currency_code", "transaction_dt"))
        .where(F.col("transaction_date").isNotNull() & F.col("currency_code").isNotNull())
        .select("currency_code", "transaction_date")
        .distinct()
    )
    cal = days.withColumn("paid", F.lit(True)).join(
        quoted.withColumn("quoted", F.lit(True)), ["currency_code", "transaction_date"], "full_outer"
    )
    w = Window.partitionBy("currency_code").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    cal = cal.withColumn("last_quote_day", F.max(F.when(F.col("quoted"), F.col("transaction_date"))).over(w))
    gaps = cal.where(F.col("paid") & F.col("quoted").isNull())
    return gaps.select(
        "transaction_date",
        "currency_code",
        "last_quote_day",
        F.datediff("transaction_date", "last_quote_day").alias("days_back"),
    )


def top_sender_share(tx: DataFrame, rates: DataFrame, n: int = 5, base: str = BASE_CURRENCY) -> DataFrame:
    """Per day and currency, the converted turnover of the ``n`` largest senders and
    its share of the day's turnover: how concentrated activity is.

    Senders rank by converted turnover (ties by account). ``row_number() <= n`` is
    planned with a partial group limit before the shuffle, so a day with millions of
    senders still ships at most ``n`` per map task.
    """
    from paymart.operators.currency import to_base_currency
    from paymart.operators.metrics import account_daily

    per_sender = account_daily(to_base_currency(tx, rates, base)).where(F.col("amount_total").isNotNull())
    w = Window.partitionBy("transaction_date", "currency_code").orderBy(
        F.col("amount_total").desc(), F.col("account_number_from")
    )
    top = per_sender.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    top = top.groupBy("transaction_date", "currency_code").agg(F.sum("amount_total").alias("top_amount"))
    total = per_sender.groupBy("transaction_date", "currency_code").agg(F.sum("amount_total").alias("amount_total"))
    out = top.join(total, ["transaction_date", "currency_code"])
    return out.select(
        F.col("transaction_date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        "top_amount",
        "amount_total",
        F.try_divide(F.col("top_amount"), F.col("amount_total")).alias("top_share"),
    )


def chargeback_impact(tx: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Per mart row, how much of its turnover was charged back later.

    A payment is charged back if its operation has a later row with status exactly
    ``chargeback``, on any day. It counts once, even with several rates; the amounts of the
    chargebacks themselves aren't used.
    """
    day_rates = base_rate_lookup(rates, base).groupBy("currency_code", "transaction_date").agg(F.sum("rate").alias("rate"))
    returned = tx.where("status = 'chargeback' AND operation_id IS NOT NULL").groupBy("operation_id").agg(F.max("transaction_dt").alias("returned_at"))
    paid = distinct_eligible(tx).join(day_rates, ["currency_code", "transaction_date"]).join(returned, "operation_id", "left")
    value = converted_amount(F.col("amount"), F.col("rate"))
    is_back = F.coalesce(F.col("returned_at") > F.col("transaction_dt"), F.lit(False))
    return paid.groupBy(F.col("transaction_date").alias("date_update"), F.col("currency_code").alias("currency_from")).agg(
        F.sum(value).alias("amount_total"),
        F.count_if(is_back).alias("n_charged_back"),
        F.coalesce(F.sum(F.when(is_back, value)), F.lit(0.0)).alias("amount_charged_back"),
    )


def line_outcomes(parsed: DataFrame, staged: DataFrame, key) -> DataFrame:
    """What staging does with every parsed batch line, given the payments staged before.

    ``outcome`` is the first that holds: ``rejected``, ``already_staged``,
    ``in_earlier_file``, ``repeated`` (within its file) or ``inserted``. ``amount_ignored``
    marks good lines whose amount no staged row of their key has afterwards. Lines and
    staged rows are laid side by side and grouped by key once, without a join.
    """
    values = [*key, "amount"]
    good = F.col("reason").isNull()
    lines = parsed.where(good).select("source_file", "line_no", batch_number(F.col("source_file")).alias("n"), *values)
    held = staged.select(*values).distinct()
    both = with_key_amount(lines.unionByName(held, allowMissingColumns=True), key)
    same_key = Window.partitionBy(*key, KEY_AMOUNT)
    same_amount = Window.partitionBy(*key, KEY_AMOUNT, "amount")
    in_file = Window.partitionBy(*key, KEY_AMOUNT, "amount", "source_file").orderBy("line_no")
    is_held = F.col("line_no").isNull()
    rated = both.select(
        "source_file",
        "line_no",
        "n",
        F.max(is_held).over(same_key).alias("key_held"),
        F.max(is_held).over(same_amount).alias("amount_held"),
        F.min("n").over(same_key).alias("first"),
        F.min("n").over(same_amount).alias("first_with_amount"),
        F.row_number().over(in_file).alias("place"),
    ).where(~is_held)
    outcome = (
        F.when(F.col("key_held"), "already_staged")
        .when(F.col("n") > F.col("first"), "in_earlier_file")
        .when(F.col("place") > 1, "repeated")
        .otherwise("inserted")
    )
    kept = F.when(F.col("key_held"), F.col("amount_held")).otherwise(F.col("first_with_amount") == F.col("first"))
    rejected = parsed.where(~good).select("source_file", "line_no", F.lit("rejected").alias("outcome"), F.lit(False).alias("amount_ignored"))
    return rated.select("source_file", "line_no", outcome.alias("outcome"), (~kept).alias("amount_ignored")).unionByName(rejected)
