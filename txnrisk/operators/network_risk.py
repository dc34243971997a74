"""Risk that spreads from labelled fraud over the network of payments."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import reliable_checkpoint, run_folder

#: Half of an account's risk is its own share of fraud, half comes from its partners.
SPREAD = 0.5
#: What the risk of an account may be off by: this much, or this part of it if that is more.
TOLERANCE = 1e-12
RELATIVE_TOLERANCE = 1e-6
#: Payments that one task holds at a time; larger tables are dealt into more blocks.
BLOCK_ROWS = 250_000
#: Accounts in more than this part of all payments have them kept with their partners.
BUSY = 0.001
#: Last steps, which pass risks on in double precision; the earlier ones' rounding fades.
EXACT_STEPS = 3
#: Steps that run as one job, in which the blocks are shuffled once.
STEPS_AT_ONCE = 14

PACKED = "block int, source int, names array<string>, rows array<bigint>, fraud array<bigint>, home array<int>, other array<int>, weight array<double>"
NETWORK = ("block int, source int, account array<string>, all_rows array<bigint>, fraud_rows array<bigint>, home array<int>, other array<int>, "
           "weight array<double>, told array<int>")
MESSAGES = "block int, source int, sums binary, risks binary, left double"
RISKS = "account string, all_rows bigint, fraud_rows bigint, risk double"


def account_risk(clean: DataFrame) -> DataFrame:
    """Rows, fraud rows and risk of every account that sends or receives money.

    An account's risk is half its share of all fraud rows plus half of what its
    partners pass on; each passes its own risk on in equal parts to its rows.
    Risks add up to 1.  Accounts that no chain of payments links to fraud have 0,
    as have all without any fraud.  A row from an account to itself counts once.

    Accounts are dealt into blocks.  A payment stays in the block of one of its
    accounts, its home, for the whole job.  In each step a block sends another only
    numbers, in an order agreed on at the start: the sums that its payments pass to
    the other's accounts, and the risks of its own accounts that the other's payments
    need.
    """
    payments = reliable_checkpoint(clean.select("nameOrig", "nameDest", (F.col("isFraud") == 1).cast("int").alias("fraud")))
    blocks = max(1, ceil(payments.count() / BLOCK_ROWS))
    network = _network(payments, blocks)
    accounts = network.where("source = -1").select(F.inline(F.arrays_zip("all_rows", "fraud_rows")))
    fraud, highest = accounts.agg(F.sum("fraud_rows"), F.max(F.col("fraud_rows") / F.col("all_rows"))).first()
    if not fraud:
        return network.where("source = -1").select(F.inline(F.arrays_zip("account", "all_rows", "fraud_rows"))).withColumn("risk", F.lit(0.0))
    still = network.drop("account").groupBy("block")
    messages, done = still.applyInArrow(_first_step(fraud), MESSAGES), 1
    steps = STEPS_AT_ONCE + EXACT_STEPS
    while done < steps - 1:
        messages = still.cogroup(messages.groupBy("block")).applyInArrow(_next_step(fraud, done >= steps - EXACT_STEPS), MESSAGES)
        done += 1
        if done % STEPS_AT_ONCE == 0:
            messages = reliable_checkpoint(messages)
        if done == STEPS_AT_ONCE:
            # Each step halves the greatest error of a risk per row, at first at most ``highest / fraud``.
            left = messages.agg(F.max("left")).first()[0] * highest / fraud
            steps = max(done + EXACT_STEPS, ceil(log(left) / -log(SPREAD)))
    return network.groupBy("block").cogroup(reliable_checkpoint(messages).groupBy("block")).applyInArrow(_last_step(fraud), RISKS)


def _first_step(fraud: int) -> Callable[[pa.Table], pa.Table]:
    return lambda block: _send(_Block(block, fraud), None, np.float32)


def _next_step(fraud: int, exact: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda block, got: _send(_Block(block, fraud), got, np.float64 if exact else np.float32)


def _last_step(fraud: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda block, got: _Block(block, fraud).result(got)


def _network(payments: DataFrame, blocks: int) -> DataFrame:
    """Every block's accounts (source -1), its payments and what it tells each other block, as arrays."""
    busy = payments.stat.freqItems(["nameOrig", "nameDest"], BUSY).first() if blocks > 1 else []
    busy = sorted({name for names in busy for name in names})
    swap = F.col("nameOrig").isin(busy) if busy else F.lit(False)
    ends = payments.select(F.when(swap, F.col("nameDest")).otherwise(F.col("nameOrig")).alias("home"),
                           F.when(swap, F.col("nameOrig")).otherwise(F.col("nameDest")).alias("other"), "fraud")
    block = {c: F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int") for c in ("home", "other")}
    packed = ends.select(block["home"].alias("block"), block["other"].alias("to"), "home", "other", "fraud").groupBy("block").applyInArrow(_pack, PACKED)
    folder = run_folder(payments.sparkSession, "account_risk")
    packed.groupBy("block").applyInArrow(_index, NETWORK).write.parquet(folder)
    return payments.sparkSession.read.parquet(folder)


def _rows(rows: list[dict], schema: str) -> pa.Table:
    """A table of ``schema``; what a row doesn't name is null."""
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "double": pa.float64(), "binary": pa.binary()}
    table = {}
    for name, kind in (field.split(" ") for field in schema.split(", ")):
        cells = [r.get(name) for r in rows]
        if not kind.startswith("array"):
            table[name] = pa.array(cells, kinds[kind])
            continue
        item = kinds[kind[6:-1]]
        lists = [pa.array([] if c is None else c, item) for c in cells]
        ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
        table[name] = pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays([pa.array([], item), *lists]), pa.list_(item),
                                               mask=pa.array([c is None for c in cells], pa.bool_()))
    return pa.table(table)


def _pack(rows: pa.Table) -> pa.Table:
    """A block's payments, one for each pair of accounts, and what others have to know of their accounts in them."""
    block = rows["block"][0].as_py()
    pairs = rows.group_by(["to", "home", "other"]).aggregate([("fraud", "count"), ("fraud", "sum")]).sort_by("to").combine_chunks()
    homes = pairs["home"].combine_chunks().dictionary_encode()
    home, count, fraud = (np.asarray(c) for c in (homes.indices, pairs["fraud_count"], pairs["fraud_sum"]))
    itself = np.asarray(pc.equal(pairs["home"], pairs["other"]))
    total = [np.bincount(home, n, len(homes.dictionary)).astype(np.int64) for n in (count, fraud)]
    out = [{"block": block, "source": -1, "names": homes.dictionary, "rows": total[0], "fraud": total[1]}]
    to = np.asarray(pairs["to"])
    starts = np.flatnonzero(np.diff(to, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(to)]):
        part = slice(start, end)
        others = pairs["other"].slice(start, end - start).combine_chunks().dictionary_encode()
        other = np.asarray(others.indices)
        told = [np.bincount(other, np.where(itself[part], 0, n[part]), len(others.dictionary)).astype(np.int64) for n in (count, fraud)]
        out.append({"block": to[start], "source": block, "names": others.dictionary, "rows": told[0], "fraud": told[1]})
        # Both ends of a payment pass something on, which would count one from an account to itself twice.
        out.append({"block": block, "source": to[start], "home": home[part], "other": other, "weight": count[part] * np.where(itself[part], 0.5, 1.0)})
    return _rows(out, PACKED)


def _index(rows: pa.Table) -> pa.Table:
    """A block's accounts, numbered, with those that each other block knows."""
    rows = rows.sort_by("source")
    block, named = rows["block"][0].as_py(), rows.filter(pc.is_valid(rows["names"]))
    names = pc.list_flatten(named["names"]).combine_chunks().dictionary_encode()
    at = np.asarray(names.indices)
    total = [np.bincount(at, np.asarray(pc.list_flatten(named[c])), len(names.dictionary)).astype(np.int64) for c in ("rows", "fraud")]
    out = [{"block": block, "source": -1, "account": names.dictionary, "all_rows": total[0], "fraud_rows": total[1]}]
    ends = np.cumsum(np.asarray(pc.list_value_length(named["names"])))
    sources = named["source"].to_pylist()
    # A block's own accounts, if it is the home of any, come first and so keep their numbers.
    out += [{"block": block, "source": s, "told": at[end - n:end]} for s, end, n in zip(sources, ends, np.diff(ends, prepend=0)) if s >= 0]
    known = _rows(out, NETWORK)
    paid = rows.filter(pc.is_valid(rows["home"])).select(["block", "source", "home", "other", "weight"])
    return pa.concat_tables([known, paid.cast(known.select(paid.column_names).schema)], promote_options="default")


class _Block:
    """The accounts and payments of one block."""

    def __init__(self, rows: pa.Table, fraud: int):
        self.accounts = rows.filter(pc.equal(rows["source"], -1))
        self.number = rows["block"][0].as_py()
        self.all_rows, own = (np.asarray(pc.list_flatten(self.accounts[c])) for c in ("all_rows", "fraud_rows"))
        self.own = own / fraud
        self.told = {r["source"].as_py(): np.asarray(r["told"].values) for r in _each(rows, "told")}
        self.paid = {r["source"].as_py(): [np.asarray(r[c].values) for c in ("home", "other", "weight")] for r in _each(rows, "home")}

    def risks(self, got: pa.Table | None) -> np.ndarray:
        """The accounts' next risks, from what all blocks sent."""
        received = np.zeros(len(self.own))
        for row in _each(got, "source") if got is not None else []:
            source = row["source"].as_py()
            if row["sums"].is_valid:
                told = self.told[source]
                received[told] += _numbers(row["sums"], len(told))
            if row["risks"].is_valid:
                home, other, weight = self.paid[source]
                received += np.bincount(home, weight * _numbers(row["risks"], other.max() + 1)[other], len(received))
        return SPREAD * received + (1 - SPREAD) * self.own

    def result(self, got: pa.Table) -> pa.Table:
        names = {c: pc.list_flatten(self.accounts[c]) for c in ("account", "all_rows", "fraud_rows")}
        return pa.table({**names, "risk": self.risks(got)})


def _each(rows: pa.Table, filled: str) -> list[dict[str, pa.Scalar]]:
    """The rows that have a value in column ``filled``."""
    rows = rows.filter(pc.is_valid(rows[filled]))
    return [{c: rows[c][i] for c in rows.column_names} for i in range(rows.num_rows)]


def _numbers(sent: pa.BinaryScalar, count: int) -> np.ndarray:
    """``count`` numbers, sent in single or double precision."""
    data = sent.as_buffer()
    return np.frombuffer(data, np.float64 if data.size == 8 * count else np.float32)


def _send(block: _Block, got: pa.Table | None, kind: type) -> pa.Table:
    """One step of a block: what it sends to each other block."""
    risks = block.risks(got)
    per_row = risks / block.all_rows
    # Risks only rise from step to step, so they may be off by this part of what they are now.
    left = (block.all_rows / np.maximum(TOLERANCE, RELATIVE_TOLERANCE * risks)).max()
    out = [{"block": to, "source": block.number, "left": left, "risks": per_row[told].astype(kind).tobytes()} for to, told in block.told.items()]
    out += [{"block": to, "source": block.number, "left": left, "sums": np.bincount(other, weight * per_row[home]).astype(kind).tobytes()}
            for to, (home, other, weight) in block.paid.items()]
    return _rows(out, MESSAGES)
