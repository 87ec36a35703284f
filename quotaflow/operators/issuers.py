"""Funds and the issuers that they hold: overlapping portfolios and turnover of holders."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions import exact_sum

# Funds of one date that are compared with as many others in one task, and how many of them at a time.
FUNDS_AT_ONCE = 4096
FUNDS_IN_MEMORY = 1024
# Sketches are exact up to some 2**SKETCH_SIZE holders. Beyond, their standard error is 0.8% of them.
SKETCH_SIZE = 14


def overlapping_pairs(portfolios: DataFrame, min_overlap: float) -> DataFrame:
    """Pairs of ``portfolios`` that overlap by at least ``min_overlap``, with the number of issuers they share.

    ``portfolios`` has data_referencia, cnpj and ``held``, an array of (issuer, share).
    The funds of a date are dealt into parts, and each two parts meet in one task.
    What two funds share adds up there in a matrix, issuer by issuer, so pairs are
    neither shuffled nor stored before they are known to qualify.
    """
    date = "data_referencia"
    parts = portfolios.groupBy(date).agg(F.ceil(F.count("*") / FUNDS_AT_ONCE).cast("int").alias("parts"))
    dealt = portfolios.join(F.broadcast(parts), date).withColumn("part", F.pmod(F.xxhash64("cnpj"), "parts").cast("int"))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        date, "cnpj", "held", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")
    )

    def by_issuer(funds: pa.Table) -> tuple[np.ndarray, ...]:
        """Issuer, position of the fund and share, sorted by issuer."""
        held = funds["held"].combine_chunks()
        fund = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
        issuer, share = (held.flatten().field(name).to_numpy() for name in ("issuer", "share"))
        order = np.lexsort((fund, issuer))
        return issuer[order], fund[order], share[order]

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        _, one, two = (k.as_py() for k in key)
        first, second = (group.filter(pc.equal(group["part"], part)) for part in (one, two))
        b_issuer, b_fund, b_share = by_issuer(second)
        names, others = (np.array(funds["cnpj"].to_pylist(), object) for funds in (first, second))
        found: list[tuple[np.ndarray, ...]] = []
        for start in range(0, len(names), FUNDS_IN_MEMORY):
            some = first.slice(start, FUNDS_IN_MEMORY)
            issuer, fund, share = by_issuer(some)
            overlap = np.zeros((len(some), len(others)))
            shared = np.zeros(overlap.shape, np.int32)
            issuers, begins = np.unique(issuer, return_index=True)
            ends = np.append(begins[1:], len(issuer))
            lefts, rights = (np.searchsorted(b_issuer, issuers, side) for side in ("left", "right"))
            for begin, end, left, right in zip(begins, ends, lefts, rights):
                if left < right:
                    cells = np.ix_(fund[begin:end], b_fund[left:right])
                    overlap[cells] += np.fmin.outer(share[begin:end], b_share[left:right])
                    shared[cells] += 1
            a, b = np.nonzero((shared > 0) & ~(overlap < min_overlap))
            once = names[a + start] < others[b] if one == two else names[a + start] != others[b]
            a, b = a[once], b[once]
            x, y = names[a + start], others[b]
            found.append((np.where(x < y, x, y), np.where(x < y, y, x), overlap[a, b], shared[a, b].astype(np.int64)))
        columns = [np.concatenate(part) for part in zip(*found)] if found else [[], [], [], []]
        kinds = [pa.string(), pa.string(), pa.float64(), pa.int64()]
        values = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        dates = pa.array([key[0].as_py()] * len(values[0]), pa.date32())
        return pa.table([dates, *values], [date, "cnpj_a", "cnpj_b", "overlap_pct", "shared_issuers"])

    schema = "data_referencia date, cnpj_a string, cnpj_b string, overlap_pct double, shared_issuers bigint"
    return meeting.groupBy(date, "one", "two").applyInArrow(compare, schema)


def portfolio_overlap(positions: DataFrame, min_overlap: float = 50.0) -> DataFrame:
    """Pairs of funds whose portfolios on one date lie to at least ``min_overlap`` percent with the same issuers.

    Positions without an issuer count in the whole portfolio but are shared with
    nobody. Issuers that only one fund holds on a date can't be shared either, and
    funds with less than ``min_overlap`` in the other ones can't qualify.
    """
    fund, issuer = ["data_referencia", "cnpj"], ["data_referencia", "emissor"]
    held = positions.groupBy(*fund, "emissor").agg(exact_sum("valor_mercado").alias("value")).checkpoint()
    totals = held.groupBy(*fund).agg(exact_sum("value").alias("total"))
    common = held.where("emissor IS NOT NULL").groupBy(*issuer).agg(F.count("*").alias("holders")).where("holders > 1")
    # Numbers stand for the texts from here on. They are fixed by the checkpoint.
    common = common.select(*issuer, F.monotonically_increasing_id().alias("issuer")).checkpoint()
    share = (F.col("value") / F.col("total") * 100).alias("share")
    portfolios = (
        held.join(common, issuer).join(totals, fund).select(*fund, "issuer", share)
        .groupBy(*fund).agg(F.collect_list(F.struct("issuer", "share")).alias("held"), F.sum("share").alias("most"))
        # Slightly more than needed qualifies here, as sums of doubles may differ in their last digits.
        .where(F.col("most") >= min_overlap - 1e-6).drop("most")
    )
    return overlapping_pairs(portfolios.checkpoint(), min_overlap)


def issuer_holder_turnover(positions: DataFrame) -> DataFrame:
    """For every issuer and year, about how many funds started and stopped holding it.

    The holders of each year are kept as a theta sketch, which tasks merge, and
    compared with those of the year before by set difference. So no list of funds is
    ever gathered, however many hold an issuer.
    """
    held = positions.where("emissor IS NOT NULL AND data_referencia IS NOT NULL").withColumn("year", F.year("data_referencia"))
    yearly = held.groupBy("emissor", "year").agg(F.theta_sketch_agg("cnpj", SKETCH_SIZE).alias("holders")).checkpoint()
    span = yearly.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    none = F.lit(None).cast("binary")
    sides = F.array(
        F.struct(F.col("year").alias("of"), F.col("holders").alias("now"), none.alias("before")),
        F.struct((F.col("year") + 1).alias("of"), none.alias("now"), F.col("holders").alias("before")),
    )
    years = yearly.select("emissor", F.inline(sides)).groupBy("emissor", "of").agg(
        F.max("now").alias("now"), F.max("before").alias("before")  # one of each at most
    )
    years = years.join(F.broadcast(span), (F.col("of") > F.col("first")) & (F.col("of") <= F.col("last")))

    def only(one: str, other: str) -> F.Column:
        number = F.when(F.col(other).isNull(), F.theta_sketch_estimate(one)).otherwise(
            F.theta_sketch_estimate(F.theta_difference(one, other))
        )
        return F.coalesce(number.cast("double"), F.lit(0.0))

    return years.select(
        "emissor", F.col("of").alias("year"), only("now", "before").alias("came_estimate"), only("before", "now").alias("left_estimate")
    )
