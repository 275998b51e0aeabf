"""Recording sales: coercion, validation, three-minute duplicate suppression,
ledger rows and receipts for a batch of submissions.

A submission is 15 text fields as typed into the sale form, plus ``seq``
(arrival number) and ``received_at``.  Each one gets a receipt:

* ``ok`` - a health check (no retailer at all); nothing is stored;
* ``error`` - the first failed field check;
* ``duplicate`` - the same store, price and quantity was accepted less
  than three minutes earlier;
* ``success`` - stored under bill number ``B-<epoch ms>``.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.dates import fiscal_year, iso_week, utc_date
from tallybook.functions.numbers import leading_decimal, leading_integer_double
from tallybook.functions.text import title_case_tokens, trim_padded, trim_ws
from tallybook.sources.storage import materialize
from tallybook.sources.tables import LEDGER_COLUMNS, MONEY, SUBMISSION_FIELDS

TEXT_FIELDS = SUBMISSION_FIELDS[:12]
OPTIONAL_FIELDS = SUBMISSION_FIELDS[4:12]

HEALTH_MESSAGE = "API running correctly"
DUPLICATE_MESSAGE = "Similar entry in last 3 min"
# Validation checks in the order they are tried, with their messages.
REQUIRED_MESSAGES = [
    ("retailer_name", "retailer_name is required"),
    ("store_code", "store_code is required"),
    ("brand", "brand is required"),
    ("style_code", "style_code is required"),
]
MRP_MESSAGE = "MRP must be 1–100000"
QTY_MESSAGE = "Qty must be 1–999"
MRP_RANGE = (1.0, 100000.0)
QTY_RANGE = (1.0, 999.0)
DUPLICATE_WINDOW_MS = 180_000
PRICE_ALERT_THRESHOLD = 50000.0


def coerce_fields(subs: DataFrame) -> DataFrame:
    """Coerce the raw fields as the sale endpoint reads them.

    Text fields are trimmed (null becomes ''); ``mrp`` and ``discount`` take
    their leading decimal number (none or zero gives 0); ``qty`` takes its
    leading integer (none or zero gives 1).  Keeps ``seq``, ``received_at``
    and the raw retailer as ``raw_retailer``, and ``qty_value`` (the
    quantity as a double, for range checks that must see over-long numbers).
    """
    qty_value = leading_integer_double("qty", 1.0)
    passed = [c for c in ("invalid_request",) if c in subs.columns]
    return subs.select(
        "seq",
        "received_at",
        *passed,
        F.col("retailer_name").alias("raw_retailer"),
        *[F.coalesce(trim_padded(c), F.lit("")).alias(c) for c in TEXT_FIELDS],
        leading_decimal("mrp", 0.0).alias("mrp"),
        qty_value.try_cast("bigint").alias("qty"),
        leading_decimal("discount", 0.0).alias("discount"),
        qty_value.alias("qty_value"),
    )


def coerce_submissions(subs: DataFrame) -> DataFrame:
    """Public view of :func:`coerce_fields`: seq plus the 15 coerced fields."""
    return coerce_fields(subs).select("seq", *TEXT_FIELDS, "mrp", "qty", "discount")


def is_health_check(raw_retailer: Column) -> Column:
    """A submission without a retailer is a liveness probe, not a sale."""
    return raw_retailer.isNull() | (raw_retailer == "")


def validation_message() -> Column:
    """First failing check on coerced fields, or null when all pass."""
    expr = None
    for field, message in REQUIRED_MESSAGES:
        cond = F.col(field) == ""
        expr = F.when(cond, F.lit(message)) if expr is None else expr.when(cond, F.lit(message))
    expr = expr.when(
        (F.col("mrp") < MRP_RANGE[0]) | (F.col("mrp") > MRP_RANGE[1]), F.lit(MRP_MESSAGE)
    ).when(
        (F.col("qty_value") < QTY_RANGE[0]) | (F.col("qty_value") > QTY_RANGE[1]), F.lit(QTY_MESSAGE)
    )
    return expr


def validated(subs: DataFrame) -> DataFrame:
    """Coerced non-health submissions with their validation ``message``."""
    return (
        coerce_fields(subs)
        .filter(~is_health_check(F.col("raw_retailer")))
        .withColumn("message", validation_message())
    )


def validate_submissions(subs: DataFrame) -> DataFrame:
    """seq and the first validation failure (null when valid) of each
    non-health submission."""
    return validated(subs).select("seq", "message")


# ---------------------------------------------------------------------------
# Three-minute duplicate suppression
# ---------------------------------------------------------------------------

KEY_COLUMNS = ["dup_store", "dup_mrp", "dup_qty"]

#: Three-minute buckets in one slice of a long chain of repeats: an hour.
SLICE_BUCKETS = 20


def suppress_duplicates(rows: DataFrame, window_ms: int = DUPLICATE_WINDOW_MS) -> DataFrame:
    """``seq``, ``t_ms`` and ``is_duplicate``: whether each row repeats an
    earlier accepted row of its key.

    ``rows`` has ``seq``, ``t_ms`` (arrival in epoch ms), the key columns
    ``dup_store``, ``dup_mrp``, ``dup_qty`` and ``pre_dup`` (already
    matched by a stored sale).  Rows are taken in ``(t_ms, seq)`` order per
    key; a row is a duplicate when ``pre_dup`` holds or an accepted row of
    its key is less than ``window_ms`` before it.  Duplicates never suppress
    later rows, so the decision is a fold along each key.

    Time is cut into buckets of ``window_ms``, each of which holds one
    accepted row of a key at most.  Buckets form a chain until a gap of
    ``window_ms`` resets the fold.  A chain shorter than the window accepts
    its first row only; longer ones are folded in slices of an hour, so a key
    that never pauses is still shared out among tasks.  Ordered per key is
    only the summary of one row per bucket.
    """
    keys = KEY_COLUMNS
    rows = rows.withColumn("bucket", F.floor(F.col("t_ms") / F.lit(window_ms)).cast("long"))
    fresh = rows.filter(~F.col("pre_dup"))
    in_order = Window.partitionBy(*keys).orderBy("bucket")
    gap = F.col("first.t_ms") - F.lag("latest").over(in_order)
    chains = (
        fresh.groupBy(*keys, "bucket")
        .agg(F.min(F.struct("t_ms", "seq")).alias("first"), F.max("t_ms").alias("latest"))
        .withColumn("opens", F.when(F.coalesce(gap >= window_ms, F.lit(True)), F.col("first")))
        .withColumn("opening", F.last("opens", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("chain", F.col("opening.t_ms"))
        .withColumn("is_long", F.max("latest").over(Window.partitionBy(*keys, "chain")) - F.col("chain") >= window_ms)
        .select(*keys, "bucket", "chain", "is_long", F.col("opening.seq").alias("opening_seq"))
    )
    chains = materialize(chains, "duplicate_chains")
    long = fresh.join(chains.filter("is_long").select(*keys, "bucket", "chain"), [*keys, "bucket"])
    decided = chains.join(_accepted_in_chains(long, window_ms), [*keys, "bucket"], "left").select(
        *keys, "bucket", F.when(F.col("is_long"), F.col("accepted_seq")).otherwise(F.col("opening_seq")).alias("accepted_seq")
    )
    return rows.join(decided, [*keys, "bucket"], "left").select(
        "seq", "t_ms", (F.col("pre_dup") | F.coalesce(F.col("seq") != F.col("accepted_seq"), F.lit(True))).alias("is_duplicate")
    )


def _accepted_in_chains(rows: DataFrame, window_ms: int) -> DataFrame:
    """The accepted rows of long chains: key columns, bucket, accepted_seq.

    What a slice accepts depends on the slice before only through the time
    from which its first row may be accepted.  So every slice first works out
    its last accepted time for each possible first row, the slices of a chain
    are joined in order, and then every slice is decided on its own.  A slice
    is one row with an array of its arrivals, so that many short ones cost
    little more than a few long ones.
    """
    chain = [*KEY_COLUMNS, "chain"]
    in_slice = [*chain, "slice"]

    @F.udf("array<struct<first_ms: long, last_ms: long>>", useArrow=True)
    def outcomes(times: list[int], number: int) -> list[tuple[int, int]]:
        times = list(times)
        # Whatever the slice before accepted, its window ends by then.
        all_free = (number * SLICE_BUCKETS + 1) * window_ms
        found = []
        for first in times[: bisect_left(times, all_free) + 1]:
            last = first
            while (i := bisect_left(times, last + window_ms)) < len(times):
                last = times[i]
            # Only neighbours merge: a first row between two others may end elsewhere.
            if found and found[-1][1] == last:
                found.pop()
            found.append((first, last))
        return found

    @F.udf("array<struct<slice: long, free_ms: long>>", useArrow=True)
    def free_times(numbers: list[int], firsts: list[int], lasts: list[int]) -> list[tuple[int, int]]:
        free, current, waiting, found = -(1 << 62), None, False, []
        for number, first, last in zip(numbers, firsts, lasts, strict=True):
            if number != current:
                current, waiting = number, True
                found.append((number, free))
            if waiting and first >= free:
                free, waiting = last + window_ms, False
        return found

    @F.udf("array<struct<bucket: long, accepted_seq: long>>", useArrow=True)
    def accepted(times: list[int], seqs: list[int], free: int) -> list[tuple[int, int]]:
        times, chosen = list(times), []
        while (i := bisect_left(times, free)) < len(times):
            chosen.append((times[i] // window_ms, seqs[i]))
            free = times[i] + window_ms
        return chosen

    # One row per millisecond at most, so a slice is bounded by its length.
    slices = (
        rows.groupBy(*chain, F.floor(F.col("bucket") / SLICE_BUCKETS).alias("slice"), "t_ms")
        .agg(F.min("seq").alias("seq"))
        .groupBy(*in_slice)
        .agg(F.sort_array(F.collect_list(F.struct("t_ms", "seq"))).alias("rows"))
    )
    free = (
        slices.select(*in_slice, F.inline(outcomes("rows.t_ms", "slice")))
        .groupBy(*chain)
        .agg(F.sort_array(F.collect_list(F.struct("slice", "first_ms", "last_ms"))).alias("ends"))
        .select(*chain, F.inline(free_times("ends.slice", "ends.first_ms", "ends.last_ms")))
    )
    return slices.join(free, in_slice).select(*KEY_COLUMNS, F.inline(accepted("rows.t_ms", "rows.seq", "free_ms")))


def _dedup_input(valid: DataFrame, pre_dup: Column | None = None) -> DataFrame:
    return valid.select(
        "seq",
        F.unix_millis("received_at").alias("t_ms"),
        F.col("store_code").alias("dup_store"),
        F.col("mrp").alias("dup_mrp"),
        F.col("qty").alias("dup_qty"),
        (pre_dup if pre_dup is not None else F.lit(False)).alias("pre_dup"),
    )


def dedup_submissions(subs: DataFrame) -> DataFrame:
    """``seq, is_duplicate`` for every valid submission."""
    valid = validated(subs).filter(F.col("message").isNull())
    # The rule reads its rows several times; stored, they are parsed once.
    return suppress_duplicates(materialize(_dedup_input(valid), "dedup_submissions")).select("seq", "is_duplicate")


# ---------------------------------------------------------------------------
# Matching against stored sales
# ---------------------------------------------------------------------------


def _day_spans(rows: DataFrame) -> list[tuple[int, int]]:
    """The runs of UTC days on which ``rows`` arrived, in microseconds: one
    entry for each gap in the calendar, however many rows there are."""
    day = 86_400_000_000
    spans: list[tuple[int, int]] = []
    for (number,) in rows.select(F.floor(F.unix_micros("received_at") / F.lit(day)).alias("day")).distinct().orderBy("day").collect():
        start = spans.pop()[0] if spans and spans[-1][1] == number * day else number * day
        spans.append((start, (number + 1) * day))
    return spans


def stored_matches(valid: DataFrame, ledger: DataFrame, window_us: int = DUPLICATE_WINDOW_MS * 1000) -> DataFrame:
    """Stored ledger sales matching each valid row on trimmed store code,
    price and quantity with ``ts`` in ``(received_at - 3 min, received_at]``.

    Returns ``seq, matched_rows, latest_match`` for rows with a match.  The
    scan of the ledger is limited to the days of the valid rows, so one old
    request adds a day to it and not all days since; only sales near a valid row of the same key go on to the match.  They
    are found by a merge join: stored columns take little space in files, and
    Spark would send far larger hash tables of them to every task.  Both sides are unioned and bucketed by time; each ledger row is also copied
    into the next bucket, so a range frame over ``(key, bucket)`` sees every
    candidate without forming pairs and without ordering a whole key in one
    task.
    """
    w = window_us
    lookups = valid.select(
        "seq",
        F.col("store_code").alias("k_store"),
        F.col("mrp").alias("k_mrp"),
        F.col("qty").cast("double").alias("k_qty"),
        F.unix_micros("received_at").alias("t_us"),
        F.lit(0).alias("is_stored"),
    ).withColumn("bucket", F.floor(F.col("t_us") / F.lit(w)).cast("long"))
    in_span = F.lit(False)
    for start, end in _day_spans(valid):
        in_span |= (F.col("ts") > F.timestamp_micros(F.lit(start - w))) & (F.col("ts") <= F.timestamp_micros(F.lit(end - 1)))
    wanted = lookups.select("k_store", "k_mrp", "k_qty", F.explode(F.array(F.col("bucket") - 1, F.col("bucket"))).alias("home"))
    stored = (
        ledger.filter(in_span)
        .filter(
            F.col("store_code").isNotNull() & F.col("mrp").isNotNull()
            & F.col("qty").isNotNull() & F.col("ts").isNotNull()
        )
        .select(
            F.lit(None).cast("long").alias("seq"),
            trim_ws("store_code").alias("k_store"),
            F.col("mrp").cast("double").alias("k_mrp"),
            F.col("qty").cast("double").alias("k_qty"),
            F.unix_micros("ts").alias("t_us"),
            F.lit(1).alias("is_stored"),
        )
        .withColumn("home", F.floor(F.col("t_us") / F.lit(w)).cast("long"))
        .join(wanted.hint("merge"), ["k_store", "k_mrp", "k_qty", "home"], "left_semi")
        .withColumn("bucket", F.explode(F.array(F.col("home"), F.col("home") + 1)))
        .drop("home")
    )
    frame = (
        Window.partitionBy("k_store", "k_mrp", "k_qty", "bucket")
        .orderBy("t_us")
        .rangeBetween(-(w - 1), 0)
    )
    both = lookups.unionByName(stored)
    counted = both.select(
        "seq",
        "is_stored",
        F.sum("is_stored").over(frame).alias("matched_rows"),
        F.max(F.when(F.col("is_stored") == 1, F.col("t_us"))).over(frame).alias("latest_us"),
    )
    return counted.filter((F.col("is_stored") == 0) & (F.col("matched_rows") > 0)).select(
        "seq",
        F.col("matched_rows").cast("long").alias("matched_rows"),
        F.timestamp_micros("latest_us").alias("latest_match"),
    )


def recent_duplicate_probe(subs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Valid submissions matching a stored sale within the previous three
    minutes: ``seq, matched_rows, latest_match``."""
    valid = validated(subs).filter(F.col("message").isNull())
    return stored_matches(valid, ledger)


# ---------------------------------------------------------------------------
# Receipts and ledger rows
# ---------------------------------------------------------------------------


def stage(coerced: DataFrame) -> DataFrame:
    """Coerced rows (possibly with an ``invalid_request`` message column)
    with ``check``, the first failure, and ``stage``: 'ok' for a health
    check, 'error' for a failure, 'valid' for a row that goes on to the
    duplicate check."""
    if "invalid_request" not in coerced.columns:
        coerced = coerced.withColumn("invalid_request", F.lit(None).cast("string"))
    return coerced.withColumn(
        "check",
        F.when(F.col("invalid_request").isNotNull(), F.col("invalid_request"))
        .when(is_health_check(F.col("raw_retailer")), F.lit(None).cast("string"))
        .otherwise(validation_message()),
    ).withColumn(
        "stage",
        F.when(is_health_check(F.col("raw_retailer")) & F.col("invalid_request").isNull(), F.lit("ok"))
        .when(F.col("check").isNotNull(), F.lit("error"))
        .otherwise(F.lit("valid")),
    )


def finish(staged: DataFrame) -> DataFrame:
    """Receipts from staged rows carrying ``is_duplicate`` (null for rows
    that never reached the duplicate check): ``status``, ``message`` and
    ``bill_no`` replace the staging columns."""
    status = (
        F.when(F.col("stage") == "ok", F.lit("ok"))
        .when(F.col("stage") == "error", F.lit("error"))
        .when(F.col("is_duplicate"), F.lit("duplicate"))
        .otherwise(F.lit("success"))
    )
    message = (
        F.when(F.col("stage") == "ok", F.lit(HEALTH_MESSAGE))
        .when(F.col("stage") == "error", F.col("check"))
        .when(F.col("is_duplicate"), F.lit(DUPLICATE_MESSAGE))
    )
    return staged.withColumn("status", status).withColumn("message", message).withColumn(
        "bill_no",
        F.when(F.col("status") == "success", F.concat(F.lit("B-"), F.unix_millis("received_at").cast("string"))),
    ).drop("check", "stage", "is_duplicate", "invalid_request")


def with_stored_matches(staged: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Add ``pre_dup``: the valid row matches a stored sale of the three
    minutes up to it (always false without ``ledger``)."""
    if ledger is None:
        return staged.withColumn("pre_dup", F.lit(False))
    valid = staged.filter(F.col("stage") == "valid")
    # Stored, so that the fold, which reads its rows several times, matches once.
    matched = materialize(stored_matches(valid, ledger).select("seq", F.lit(True).alias("pre_dup")), "stored_matches")
    return staged.join(matched, "seq", "left").withColumn("pre_dup", F.coalesce("pre_dup", F.lit(False)))


def decide(coerced: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Receipts for coerced submissions (the output of :func:`coerce_fields`,
    possibly with an ``invalid_request`` message column): the coerced
    columns plus ``status``, ``message`` and ``bill_no``.

    With ``ledger``, a stored sale of the same key in the three minutes up
    to a submission also makes it a duplicate.
    """
    # The staged rows feed the stored-sale match, the fold and the final
    # join; writing them once parses and validates each row a single time
    # and cuts the lineage a lost executor would otherwise replay.
    return fold(with_stored_matches(materialize(stage(coerced), "staged_submissions"), ledger))


def fold(staged: DataFrame) -> DataFrame:
    """Receipts for staged rows with ``pre_dup`` (see :func:`finish`)."""
    staged = staged.withColumn("t_ms", F.unix_millis("received_at"))
    decided = suppress_duplicates(_dedup_input(staged.filter(F.col("stage") == "valid"), F.col("pre_dup")))
    return finish(staged.join(decided, ["seq", "t_ms"], "left").drop("t_ms"))


def ingest_outcomes(subs: DataFrame) -> DataFrame:
    """One receipt per submission: ``seq, status, message, bill_no``."""
    return decide(coerce_fields(subs)).select("seq", "status", "message", "bill_no")


def ledger_rows(decided: DataFrame) -> DataFrame:
    """The 23-column standardized ledger rows (plus ``seq``) of the
    successful rows of :func:`decide`."""
    ok = decided.filter(F.col("status") == "success")
    mrp = F.col("mrp").try_cast(MONEY)
    qty = F.col("qty").try_cast("int")
    mrp_value = (mrp * qty).try_cast(MONEY)
    discount = F.col("discount").try_cast(MONEY)
    day = utc_date("received_at")
    cols = {
        "retailer_name": title_case_tokens("retailer_name"),
        "store_code": F.col("store_code"),
        "bill_no": F.col("bill_no"),
        "sale_at": F.col("received_at"),
        "week": iso_week(day),
        "fy": fiscal_year(day),
        "stock_no": F.concat(F.lit("STK-"), F.col("style_code")),
        "brand": F.upper("brand"),
        "style_code": F.upper("style_code"),
        **{c: F.col(c) for c in OPTIONAL_FIELDS},
        "mrp": mrp,
        "qty": qty,
        "mrp_value": mrp_value,
        "discount": discount,
        "bill_val": F.greatest(F.lit(0).cast(MONEY), (mrp_value - discount)).try_cast(MONEY),
        "ts": F.col("received_at"),
    }
    return ok.select("seq", *[cols[c].alias(c) for c in LEDGER_COLUMNS])


ACCEPTED_COLUMNS = [
    "seq", "retailer_name", "store_code", "bill_no", "sale_at", "week", "fy", "stock_no",
    "brand", "style_code", "mrp", "qty", "mrp_value", "discount", "bill_val", "ts",
]


def accepted_ledger_rows(subs: DataFrame) -> DataFrame:
    """Standardized ledger rows for the submissions that succeed."""
    return ledger_rows(decide(coerce_fields(subs))).select(*ACCEPTED_COLUMNS)


def price_alerts(decided: DataFrame, threshold: float = PRICE_ALERT_THRESHOLD, keys: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Accepted sales priced above ``threshold`` per unit: ``keys``, store,
    style as typed, price and gross total before discount."""
    return decided.filter((F.col("status") == "success") & (F.col("mrp") > threshold)).select(
        *keys,
        "store_code",
        "style_code",
        F.col("mrp"),
        (F.col("mrp") * F.col("qty").cast("double")).alias("gross_total"),
    )


def ingest_price_alerts(subs: DataFrame, threshold: float = PRICE_ALERT_THRESHOLD) -> DataFrame:
    return price_alerts(decide(coerce_fields(subs)), threshold)


def outcome_summary(decided: DataFrame) -> DataFrame:
    """Submissions per ``(status, message)`` with price-alert and zero-bill counts."""
    success = F.col("status") == "success"
    gross = F.col("mrp") * F.col("qty").cast("double")
    return decided.groupBy("status", "message").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(success & (F.col("mrp") > PRICE_ALERT_THRESHOLD)).alias("price_alerts"),
        F.count_if(success & (F.col("discount") >= gross)).alias("zero_bills"),
    )


def ingest_outcome_summary(subs: DataFrame) -> DataFrame:
    return outcome_summary(decide(coerce_fields(subs)))
