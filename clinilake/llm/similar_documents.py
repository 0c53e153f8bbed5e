"""Groups documents whose word shingles overlap almost entirely.

Two similar sets must share tokens among their first ones, in any order that is the
same for all sets.  Rare tokens come first, so few unrelated sets meet.  A set whose
first tokens look expensive gets a longer prefix: with one token more on both sides,
similar sets share one token more, so more shared tokens can be asked of a pair
before its sets are compared (adaptive multi-match prefixes).

Documents with equal sets are one node throughout.  Tokens that many sets have in
their prefix don't make pairs: all their sets form one block with the token's first
set.  A block of any size is compared in parts of bounded size.  Each part holds the
first set too, so in a group of near copies the parts are joined by it; only sets that
aren't linked to the first one go on to meet the other parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.llm import textscan
from clinilake.llm.bloom import with_passing
from clinilake.llm.store import components, stored

SHINGLE_WORDS, PERCENT = 3, 90
#: Slots of the table of token counts that orders the tokens.
COUNT_BITS = 18
#: Sets that share a token and are paired one by one; more form a block.
PAIRED = 64
#: Sets and shingles of one side of a comparison task.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20
#: Tasks that the members of one large block are dealt to when they learn its number of parts.
SALTS = 64


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, data, offsets in textscan.slices(texts):
        data = textscan.lower(data)
        starts, ends, firsts = textscan.word_bounds(data, offsets)
        hashes, bounds = textscan.shingle_hashes(textscan.span_hashes(data, starts, ends), firsts, size)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])


def _name(tokens: np.ndarray) -> int | None:
    """One number for a whole set; None for the empty one."""
    if not len(tokens):
        return None
    places = textscan.mix(np.arange(1, len(tokens) + 1, dtype=np.uint64))
    return int(textscan.mix(np.array([(textscan.mix(tokens ^ places)).sum()], dtype=np.uint64)).view(np.int64)[0])


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _first(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Tokens of a set of ``n`` among which similar sets share one at least."""
    return n - -(-n * percent // 100) + 1


def _least_depth(n: np.ndarray, percent: int) -> np.ndarray:
    """Shared tokens that any set similar to one of ``n`` tokens asks for at least."""
    smallest = -(-n * percent // 100)
    return np.minimum(1 + _first(smallest, percent) / 3, -(-smallest * percent // 100)).astype(np.int64)


def describe(rows: DataFrame, size: int) -> DataFrame:
    """A row (doc, set, n_shingles) per document, and rows (slot, n) that count the tokens of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(1 << COUNT_BITS, dtype=np.int64), set()
        names = ["doc", "set", "n_shingles", "slot", "n"]
        for batch in batches:
            found, sizes = [], []
            for tokens in _sets(batch.column(1), size):
                found.append(_name(tokens))
                sizes.append(len(tokens))
                if found[-1] not in seen:  # copies count once per task
                    if len(seen) >= 1 << 18:
                        seen.clear()
                    seen.add(found[-1])
                    np.add.at(counts, _slot(tokens), 1)
            none = pa.nulls(len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64()), pa.array(sizes, pa.int64()), none, none], names=names)
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([none.cast(batch_type), none, none, pa.array(used), pa.array(counts[used])], names=names)

    kind = rows.schema["doc"].dataType.simpleString()
    batch_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return rows.mapInArrow(run, f"doc {kind}, set long, n_shingles long, slot long, n long")


def prefixes(rows: DataFrame, excess: np.ndarray, size: int, percent: int) -> DataFrame:
    """(token, set, n, level, depth): the prefix of every set.

    ``level`` is the number of shared tokens from which on the token belongs to the
    prefix; ``depth`` is the number that the set's own prefix allows to ask for.
    """
    shared = rows.sparkSession.sparkContext.broadcast(excess)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            out = []
            for tokens in _sets(batch.column(1), size):
                n, name = len(tokens), _name(tokens)
                if not n or name in seen:
                    continue
                if len(seen) >= 1 << 18:
                    seen.clear()
                seen.add(name)
                often = shared.value[_slot(tokens)]
                order = np.lexsort((tokens, often))
                overlap = -(-n * percent // 100)
                first = _first(n, percent)
                # Comparing a large set is dear, and common tokens bring many candidates.
                cost = first / 3 + np.log2(1 + often[order[:first]].sum())
                depth = int(min(1 + cost, overlap))
                chosen = tokens[order[:first + depth - 1]].view(np.int64)
                level = np.maximum(np.arange(len(chosen)) - first + 2, 1)
                out.append((chosen, np.full(len(chosen), name), np.full(len(chosen), n), level, np.full(len(chosen), depth)))
            if out:
                columns = [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["token", "set", "n", "level", "depth"])

    return rows.mapInArrow(run, "token long, set long, n long, level long, depth long")


def candidates(prefix: DataFrame, percent: int) -> DataFrame:
    """(a, b, need, block): pairs of sets that share a token, or the first set and a member of a block.

    The rows of a token come in order and are dealt with as they pass; of a token
    that many sets share, only the first set is kept in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "need", "block"]
        held, hub = np.zeros((5, 0), dtype=np.int64), None  # rows of the last token so far; (token, first set) once it is a block

        def emit(a: np.ndarray, b: np.ndarray, need: np.ndarray, block: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(need), pa.array(np.full(len(a), block))], names=names)

        def pairs(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            token, name, n, level, depth = rows
            for step in range(1, PAIRED):
                at = np.flatnonzero(token[step:] == token[:-step])
                if not len(at):
                    break
                to = at + step
                need = np.minimum(depth[at], depth[to])
                fits = (np.minimum(n[at], n[to]) * 100 >= np.maximum(n[at], n[to]) * percent) & (np.maximum(level[at], level[to]) <= need)
                if fits.any():
                    yield emit(name[at[fits]], name[to[fits]], need[fits], False)

        def split(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            if rows.shape[1]:
                starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
                sizes = np.diff(np.r_[starts, rows.shape[1]])
                large = np.repeat(sizes > PAIRED, sizes)
                if large.any():
                    first = np.repeat(rows[1, starts], sizes)
                    yield emit(first[large], rows[1, large], _least_depth(rows[2, large], percent), True)
                yield from pairs(rows[:, ~large])

        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            rows = rows[:, np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]]  # copies met in several tasks
            if hub is not None:
                more = rows[0] == hub[0]
                yield emit(np.full(more.sum(), hub[1]), rows[1, more], _least_depth(rows[2, more], percent), True)
                rows = rows[:, ~more]
                if not rows.shape[1]:
                    held = rows
                    continue
                hub = None
            last = np.searchsorted(rows[0], rows[0, -1])
            yield from split(rows[:, :last])
            held = rows[:, last:]
            if held.shape[1] > PAIRED:
                hub = held[0, 0], held[1, 0]
                yield from split(held)
                held = held[:, :0]
        yield from split(held)

    return prefix.repartition("token").sortWithinPartitions("token", "set").mapInArrow(run, "a long, b long, need long, block boolean")


def _links(sets: list[np.ndarray], names: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the similar pairs among the sets."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owner = np.repeat(np.arange(n), sizes)[order]
    column = np.cumsum(np.r_[0, tokens[order][1:] != tokens[order][:-1]])
    common = np.zeros((n, n), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        part = np.zeros((n, 4096), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        part = part[:, part.sum(axis=0) > 1]
        common += part @ part.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    root = np.full(n, -1)
    for i in range(n):
        if root[i] < 0:
            new = np.array([i])
            while len(new):
                root[new] = i
                new = np.flatnonzero(similar[new].any(axis=0) & (root < 0))
    other = root != np.arange(n)
    return names[root[other]], names[other]


def _uncovered(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b, block) without pairs that meet anyway, as both have the same smallest partner."""
    lowest = edges.groupBy("b").agg(F.min("a").alias("low"))
    edges = edges.join(lowest, "b").join(lowest.select(F.col("b").alias("a"), F.col("low").alias("a_low")), "a", "left")
    return edges.where("block or a = low or a_low is null or a_low <> low").select("a", "b")


def _parts(members: DataFrame, counted: DataFrame, name: str) -> DataFrame:
    """``members`` with the number of bounded parts that the rows of ``counted`` with the same hub make up."""
    needed = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    many = counted.groupBy("hub").agg(needed.alias(name)).where(F.col(name) > 1)
    many = many.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    members = members.withColumn("salt", F.pmod(F.xxhash64("set"), F.lit(SALTS)).cast("int"))
    return members.join(many, ["hub", "salt"], "left").withColumn(name, F.coalesce(name, F.lit(1))).drop("salt")


def _part_of(name: str) -> Column:
    return F.pmod(F.xxhash64("set", F.lit(name)), F.col(name)).cast("int")


def _every(name: str) -> Column:
    return F.sequence(F.lit(0), F.col(name) - 1)


def _compared(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b, hub): links among the members (hub, one, other, set, doc) of each group (hub, one, other).

    A set ``a`` that isn't linked to the hub has a row with b NULL.
    """
    def compare(group: pa.Table) -> pa.Table:
        # Rows that repeat an id bring other texts along; only the set that was asked for counts.
        sets = {name: tokens for name, tokens in zip(group["set"].to_pylist(), _sets(group["text"], size), strict=True)
                if name == _name(tokens)}
        hub = group["hub"][0].as_py()
        names = np.array(sorted(sets, key=lambda name: name != hub), dtype=np.int64)
        a, b = _links([sets[n] for n in names.tolist()], names, percent) if len(names) > 1 else (names[:0], names[:0])
        alone = np.setdiff1d(names, np.r_[hub, b[a == hub]])  # the hub comes first and so names its component
        return pa.table({"a": np.r_[a, alone], "b": pa.array(np.r_[b, alone], mask=np.arange(len(a) + len(alone)) >= len(a)),
                         "hub": np.full(len(a) + len(alone), hub)})

    rows = members.join(texts, "doc").select("hub", "one", "other", "set", "text")
    return rows.groupBy("hub", "one", "other").applyInArrow(compare, "a long, b long, hub long")


def verified(members: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links that join all similar sets among the members (hub, set, doc, n) of each hub."""
    wanted = members.select("doc").distinct()
    texts = with_passing(rows, "doc", wanted).where("passes").select("doc", "text")
    members = stored(_parts(members, members, "parts"), "members")
    place = F.when(F.col("set") == F.col("hub"), _every("parts")).otherwise(F.array(_part_of("parts")))
    first = members.select("hub", F.explode(place).alias("one"), F.lit(0).alias("other"), "set", "doc")
    found = stored(_compared(first, texts, size, percent), "links")

    open_ = found.where("b is null").select("hub", F.col("a").alias("set")).join(members.where("parts > 1"), ["hub", "set"])
    if not open_.isEmpty():
        ours = _parts(open_, open_, "blocks").select("hub", _part_of("blocks").alias("one"), F.explode(_every("parts")).alias("other"), "set", "doc")
        theirs = _parts(members.join(open_.select("hub").distinct(), "hub", "left_semi"), open_, "blocks")
        theirs = theirs.select("hub", F.explode(_every("blocks")).alias("one"), _part_of("parts").alias("other"), "set", "doc")
        found = found.unionByName(_compared(ours.unionByName(theirs).distinct(), texts, size, percent))
    return found.where("b is not null").select("a", "b")


def similar_documents(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every row.

    Two rows are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more; a component is named by its smallest id.  A
    text with fewer words has one shingle; NULL and empty texts have none and are
    alone.  Repeated rows are in one component.  A row with a NULL id joins the
    component of the rows with its text, if there are any.  Other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    described = stored(describe(rows, size), "sets")
    slots = described.where("slot is not null").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << COUNT_BITS)
    for slot, n in slots.collect():  # one row per slot at most
        counts[slot] = n
    usual = np.median(counts)
    excess = np.where(counts > usual + 6 * np.sqrt(usual) + 4, counts - usual, 0).astype(np.int64)

    known = described.where("slot is null").select("doc", "set", "n_shingles")
    found = candidates(prefixes(rows, excess, size, percent), percent)
    found = stored(found.groupBy("a", "b", "block").agg(F.count("*").alias("n"), F.max("need").alias("need")), "shared")
    pairs, blocks = found.where("not block"), found.where("block")
    # A member whose shared tokens, in all blocks and with its closest partner, are too few has no similar set.
    closest = pairs.select(F.explode(F.array("a", "b")).alias("b"), "n").groupBy("b").agg(F.max("n").alias("closest"))
    common = blocks.groupBy("b").agg(F.sum("n").alias("common")).join(closest, "b", "left")
    blocks = blocks.join(common, "b").where(F.col("common") + F.coalesce("closest", F.lit(0)) >= F.col("need"))
    found = stored(pairs.where("n >= need").unionByName(blocks.select(pairs.columns)).select("a", "b", "block"), "candidates")
    found = _uncovered(found)
    members = found.unionByName(found.select("a", F.col("a").alias("b"))).distinct().select(F.col("a").alias("hub"), F.col("b").alias("set"))
    nodes = known.where("set is not null").groupBy("set").agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n"))
    links = verified(stored(members.join(nodes, "set"), "members"), rows, size, percent)
    joined = components(links)
    named = nodes.join(joined, nodes["set"] == joined["node"], "left").select("set", "doc", F.coalesce("component", "set").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = named.join(smallest, "root").select("set", "component_id")
    return known.join(named, "set", "left").select(F.col("doc").alias(id_col), "n_shingles",
                                                   F.coalesce("component_id", "doc").alias("component_id"))
