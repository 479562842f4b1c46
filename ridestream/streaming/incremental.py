"""Ordered per-key questions on a stream, run with the batch operators per micro-batch.

Rows become *final* once the newest drop-off seen is at least the allowed
delay past them: every row that could still arrive comes after them in
``(t, seq)`` order.  Each micro-batch hands its final rows, together with a
small per-key carry from earlier batches, to the same distributed operators
the batch questions use (:mod:`ridestream.operators.sequence`), which slice
hot keys by time.  Nothing is gathered per key into one task.

State lives in tables keyed by batch id below the job's state folder:
``pending`` (rows not yet final), ``info`` (newest drop-off, rows numbered so
far) and the question's own carry.  A retried batch reads the state of the
batches before it and rewrites only its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.eventtime import HOUR, micros
from ridestream.operators.sequence import Running, next_in_sequence, running, trailing_count
from ridestream.streaming.late import BATCH, write_batch_partition
from ridestream.streaming.statetable import StateTable, written_batches


def committed_before(spark, folder: str, batch_id: int) -> int | None:
    """The newest batch id below ``batch_id`` with a partition in ``folder``."""
    return max((i for i in written_batches(spark, folder) if i < batch_id), default=None)


def partition_at(spark, folder: str, batch_id: int | None) -> DataFrame | None:
    """The rows batch ``batch_id`` wrote to ``folder``; None when it wrote none."""
    if batch_id is None:
        return None
    path = f"{folder}/{BATCH}={batch_id}"
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
        return None
    return spark.read.parquet(path)


class FinalRows:
    """``foreachBatch`` function that releases rows in event-time order.

    ``prepare`` turns a micro-batch into the question's rows (with ``t`` and
    ``seq``); ``process(final, batch_id, previous, watermark)`` receives the
    rows that became final in this batch, the id of the last committed batch
    (whose carry partitions hold the state) and the watermark below which
    every row is final.  It writes the question's output and carry for
    ``batch_id``, also when ``final`` is empty.
    """

    def __init__(self, state: str, prepare, process, delay_micros: int = HOUR,
                 time_col: str = "dropoff_datetime"):
        self.state, self.prepare, self.process = state, prepare, process
        self.delay, self.time_col = delay_micros, time_col

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = committed_before(spark, f"{self.state}/info", batch_id)
        info = partition_at(spark, f"{self.state}/info", previous)
        newest_before = None if info is None else info.first()[0]
        newest_now = batch.agg(F.max(self.time_col)).collect()[0][0]
        newest = max([v for v in (newest_before, newest_now) if v is not None], default=None)
        rows = self.prepare(batch)
        pending = partition_at(spark, f"{self.state}/pending", previous)
        pool = rows if pending is None else pending.unionByName(rows)
        if newest is not None:
            watermark = micros(F.lit(newest).cast("timestamp")) - self.delay
            pool = pool.withColumn("_final", micros(F.col("t")) <= watermark).cache()
            try:
                self.process(pool.where(F.col("_final")).drop("_final"), batch_id, previous, watermark)
                write_batch_partition(pool.where(~F.col("_final")).drop("_final"), f"{self.state}/pending", batch_id)
            finally:
                pool.unpersist()
        else:
            write_batch_partition(pool, f"{self.state}/pending", batch_id)
        write_batch_partition(spark.createDataFrame([(newest,)], "newest timestamp"), f"{self.state}/info", batch_id)


class RunningByKey:
    """Running aggregates per key; the state is one row of totals per key."""

    def __init__(self, out: str, carry: str, keys: list[str], aggs: list[Running], select: list):
        self.out, self.keys, self.aggs, self.select = out, keys, aggs, select
        self.totals = StateTable(carry, keys, {a.out: F.max(a.out) if a.kind == "max" else F.sum(a.out) for a in aggs})

    def __call__(self, final: DataFrame, batch_id: int, previous: int | None, watermark) -> None:
        before = self.totals.before(final.sparkSession, batch_id)
        rows = running(final, self.keys, self.aggs)
        totals = final.groupBy(*self.keys).agg(*[a.total(a.value).alias(a.out) for a in self.aggs])
        if before is not None:
            prior = before.select(*self.keys, *[F.col(a.out).alias(f"_prior_{a.out}") for a in self.aggs])
            rows = rows.join(prior, self.keys, "left")
            for a in self.aggs:
                rows = rows.withColumn(a.out, a.merge(F.col(a.out), F.col(f"_prior_{a.out}")))
        write_batch_partition(rows.select(*self.select), self.out, batch_id)
        self.totals.add(totals, batch_id)


class TrailingByKey:
    """Trailing counts per key; the carry holds the final rows still inside the window."""

    def __init__(self, out: str, carry: str, keys: list[str], width_micros: int, count: str,
                 select: list, seq: str = "seq"):
        self.out, self.carry, self.keys, self.width = out, carry, keys, width_micros
        self.count, self.select, self.seq = count, select, seq

    def __call__(self, final: DataFrame, batch_id: int, previous: int | None, watermark) -> None:
        spark = final.sparkSession
        before = partition_at(spark, self.carry, previous)
        rows = final.withColumn("_new", F.lit(True))
        if before is not None:
            rows = before.withColumn("_new", F.lit(False)).unionByName(rows)
        counted = trailing_count(rows, self.keys, self.width, out=self.count, seq=self.seq)
        write_batch_partition(counted.where(F.col("_new")).select(*self.select), self.out, batch_id)
        # Rows still final later lie at or after the watermark; keep what their windows can reach.
        keep = rows.where(micros(F.col("t")) > watermark - self.width).drop("_new")
        write_batch_partition(keep, self.carry, batch_id)


class LastByKey:
    """The last row of every key in ``(t, seq)`` order over all batches."""

    def __init__(self, carry: str, key: str):
        self.key = key
        self.rows = StateTable(carry, [key], {"_last": F.max("_last")})

    def followed_by(self, final: DataFrame, batch_id: int) -> DataFrame:
        """The rows of this batch behind the last earlier row of every key."""
        before = self.rows.before(final.sparkSession, batch_id)
        return final if before is None else before.select(self.key, "_last.*").select(*final.columns).unionByName(final)

    def add(self, final: DataFrame, batch_id: int) -> None:
        others = [c for c in final.columns if c not in (self.key, "t", "seq")]
        self.rows.add(final.select(self.key, F.struct("t", "seq", *others).alias("_last")), batch_id)


class NextByKey:
    """Pairs each row with the key's next row; the state is each key's last final row."""

    def __init__(self, out: str, carry: str, key: str, next_cols: list[str], finish):
        self.out, self.key, self.cols, self.finish = out, key, next_cols, finish
        self.last = LastByKey(carry, key)

    def __call__(self, final: DataFrame, batch_id: int, previous: int | None, watermark) -> None:
        rows = self.last.followed_by(final, batch_id)
        paired = next_in_sequence(rows, self.key, self.cols).where(F.col("next_seq").isNotNull())
        write_batch_partition(self.finish(paired), self.out, batch_id)
        self.last.add(final, batch_id)


class MeanGapAlerts:
    """Next-trip gaps of 0 to 60 minutes whose fleet-wide running mean exceeds a limit.

    Pairs become known in event-time order across batches, so each batch's
    pairs follow all earlier ones; the fleet-wide sum and count are carried.
    """

    def __init__(self, out: str, carry: str, low_ms: int, high_ms: int, limit_ms: int):
        self.out, self.carry = out, carry
        self.low, self.high, self.limit = low_ms, high_ms, limit_ms
        self.last = LastByKey(f"{carry}/last", "medallion")

    def __call__(self, final: DataFrame, batch_id: int, previous: int | None, watermark) -> None:
        spark = final.sparkSession
        rows = self.last.followed_by(final, batch_id)
        paired = next_in_sequence(rows, "medallion", ["t", "pickup_datetime"]).where(F.col("next_seq").isNotNull())
        gaps = paired.select(F.col("next_seq").alias("seq"), F.col("next_t").alias("t"),
                             (F.unix_millis("next_pickup_datetime") - F.unix_millis("dropoff_datetime")).alias("gap_ms"))
        gaps = gaps.where(F.col("gap_ms").between(self.low, self.high)).cache()
        try:
            sums = partition_at(spark, f"{self.carry}/sums", previous)
            s0, n0 = (0, 0) if sums is None else tuple(sums.first())
            means = running(gaps, [], [Running("_s", "sum", F.col("gap_ms")), Running("_n", "count", F.col("gap_ms"))])
            means = means.select("seq", (F.col("_s") + s0).alias("_s"), (F.col("_n") + n0).alias("_n"))
            alerts = means.where(F.col("_s") > F.lit(self.limit) * F.col("_n")).select(
                "seq", (F.col("_s").cast("double") / F.col("_n")).alias("mean_idle_time"))
            write_batch_partition(alerts, self.out, batch_id)
            total = gaps.agg(F.coalesce(F.sum("gap_ms"), F.lit(0)), F.count(F.lit(1))).first()
            write_batch_partition(spark.createDataFrame([(int(s0 + total[0]), int(n0 + total[1]))], "s long, n long"),
                             f"{self.carry}/sums", batch_id)
        finally:
            gaps.unpersist()
        self.last.add(final, batch_id)


class NoFollowerByKey:
    """Rows after which the key has no matching row within a time width.

    A row is decided once the watermark is a full width past it.  Until then
    it stays in the carry, and so does every final row that may still follow
    an undecided one: the carry is the final rows less than a width behind
    the watermark.  Each batch answers with the batch anti join of
    :func:`ridestream.operators.bandjoin.followed_within`.  ``match`` pairs a
    column of the earlier row with the column of the later row it must equal.
    """

    def __init__(self, out: str, carry: str, keys: list[str], match: list[tuple[str, str]],
                 width_micros: int, select: list):
        self.out, self.carry, self.keys, self.match = out, carry, keys, match
        self.width, self.select = width_micros, select

    def __call__(self, final: DataFrame, batch_id: int, previous: int | None, watermark) -> None:
        from ridestream.operators.bandjoin import followed_within

        spark = final.sparkSession
        before = partition_at(spark, self.carry, previous)
        rows = final if before is None else before.select(*final.columns).unionByName(final)
        rows = rows.cache()
        try:
            t_micros = micros(F.col("t"))
            # A trip at the watermark itself can still arrive, and would be in time.
            due = rows.where(t_micros + self.width < watermark)
            later = rows.select(*self.keys, F.col("t").alias("b_t"), F.col("seq").alias("b_seq"),
                                *[F.col(b).alias(a) for a, b in self.match])
            lonely = followed_within(due, later, [*self.keys, *[a for a, _ in self.match]], self.width)
            write_batch_partition(lonely.select(*self.select), self.out, batch_id)
            write_batch_partition(rows.where(t_micros + self.width >= watermark), self.carry, batch_id)
        finally:
            rows.unpersist()


class ChainsByKey:
    """Chains of ``length`` rows of one key with strictly rising values, across batches.

    The carry holds the rows still without a next larger row (only rows of
    later batches can resolve them) and the pointer paths of chains not yet
    complete; open chains never expire.  Each batch resolves the open rows
    with the two-pass next-greater scan of
    :mod:`ridestream.operators.chains` and follows pointers with joins on
    ``seq``.  A chain is reported in the batch that supplies its last row.
    """

    def __init__(self, out: str, carry: str, key: str, value: str, extra: list[str], length: int = 4):
        self.out, self.carry, self.key, self.value = out, carry, key, value
        self.extra, self.length = extra, length

    def __call__(self, final: DataFrame, batch_id: int, previous: int | None, watermark) -> None:
        from ridestream.operators.chains import next_greater

        spark = final.sparkSession
        cols = [self.key, "t", "seq", self.value, *self.extra]
        new = final.select(*cols, F.lit(None).cast("long").alias("ng_seq"), F.lit(True).alias("_new"))
        before = partition_at(spark, self.carry, previous)
        pool = new if before is None else before.select(*cols, "ng_seq", F.lit(False).alias("_new")).unionByName(new)
        pool = pool.cache()
        pointers = None
        try:
            found = next_greater(pool.where(F.col("ng_seq").isNull()), self.key, self.value)
            pointers = (pool.select("seq", "ng_seq")
                        .join(found.withColumnRenamed("ng_seq", "_found"), "seq", "left")
                        .select("seq", F.coalesce("ng_seq", "_found").alias("ng_seq"))).cache()
            hops = pointers.select("seq", F.col("ng_seq").alias("s1"))
            for i in range(2, self.length):
                step = pointers.select(F.col("seq").alias("_from"), F.col("ng_seq").alias(f"s{i}"))
                hops = hops.join(step, hops[f"s{i - 1}"] == step["_from"], "left").drop("_from")
            last = f"s{self.length - 1}"
            fresh = pool.where(F.col("_new")).select(F.col("seq").alias(last))
            done = hops.where(F.col(last).isNotNull()).join(fresh, last, "left_semi")
            firsts = pool.select("seq", *self.extra)
            write_batch_partition(done.join(firsts, "seq").select(
                F.col("seq").alias("first_seq"), F.col(last).alias("last_seq"), *self.extra), self.out, batch_id)
            open_paths = hops.where(F.col(last).isNull())
            needed = open_paths.select(F.explode(F.array("seq", *[f"s{i}" for i in range(1, self.length - 1)]))
                                       .alias("seq")).where(F.col("seq").isNotNull()).distinct()
            kept = (pool.drop("ng_seq", "_new").join(pointers, "seq")
                    .join(needed, "seq", "left_semi"))
            write_batch_partition(kept.select(*cols, "ng_seq"), self.carry, batch_id)
        finally:
            if pointers is not None:
                pointers.unpersist()
            pool.unpersist()


class TopOverall:
    """The first ``n`` rows ever produced by another step, in a fixed order.

    Each batch merges the rows the inner step wrote for it into the retained
    ``n`` rows, which is all the state needed: a row outside the top ``n``
    can never come back.  The output partition of a batch holds the current
    top ``n``, ranked; the newest partition is the answer so far.
    """

    def __init__(self, inner, inner_out: str, out: str, carry: str, order: list, n: int,
                 rank: str = "rank"):
        self.inner, self.inner_out, self.out, self.carry = inner, inner_out, out, carry
        self.order, self.n, self.rank = order, n, rank

    def __call__(self, final: DataFrame, batch_id: int, previous: int | None, watermark) -> None:
        from pyspark.sql import Window

        spark = final.sparkSession
        self.inner(final, batch_id, previous, watermark)
        fresh = partition_at(spark, self.inner_out, batch_id)
        before = partition_at(spark, self.carry, previous)
        pool = [d for d in (before, fresh) if d is not None]
        if not pool:
            return
        rows = pool[0] if len(pool) == 1 else pool[0].unionByName(pool[1])
        top = rows.orderBy(*self.order).limit(self.n)
        write_batch_partition(top, self.carry, batch_id)
        ranked = top.withColumn(self.rank, F.row_number().over(Window.orderBy(*self.order)).cast("int"))
        write_batch_partition(ranked, self.out, batch_id)


def newest_partition(spark, folder: str) -> DataFrame | None:
    """The newest batch partition of ``folder`` (the current answer of a :class:`TopOverall`)."""
    newest = committed_before(spark, folder, 1 << 62)
    return partition_at(spark, folder, newest)


class TopOfStream:
    """``foreachBatch`` function keeping the first ``n`` rows ever seen in a fixed order.

    Each micro-batch is merged into the retained ``n`` rows; the newest output
    partition holds the answer so far.
    """

    def __init__(self, out: str, carry: str, order: list, n: int):
        self.out, self.carry, self.order, self.n = out, carry, order, n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = partition_at(spark, self.carry, committed_before(spark, self.carry, batch_id))
        rows = batch.drop(BATCH) if before is None else before.unionByName(batch.drop(BATCH))
        top = rows.orderBy(*self.order).limit(self.n)
        write_batch_partition(top, self.carry, batch_id)
        write_batch_partition(top, self.out, batch_id)
