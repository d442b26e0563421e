"""Exact near-duplicate groups of texts by the Jaccard similarity of their word shingles.

The join works on a token-group matrix.  Similar documents are first put into
groups; each group stores the union of its members' tokens.  A document from
elsewhere can only link to a member if enough of its tokens lie in that union,
so only groups that pass this bound are opened and compared member by member.

Which documents and groups meet at all is settled by blocks of tokens: the range
of hash values is cut into so many blocks that two sets which are similar enough
must agree on one whole block that isn't empty.  A passage that many documents
share doesn't fill whole blocks, so it brings few of them together.  All but small
sets agree on many blocks, so a fixed number is enough, and only blocks of two
tokens or more count: else each frequent token would bring a part of all documents
together.  Two sets that are similar enough miss each other with a chance below ``MISSED``.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count
from math import ceil, exp, log, log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from larder.llm.shingles import mix, shingle_set
from larder.llm.storage import Workspace
from larder.operators.components import connected_components

GROUP_TOKENS = 30_000
#: Highest chance that two sets which are similar enough share no key.
MISSED = 1e-12
#: Sets of fewer tokens are compared by all their blocks, without any such chance.
SMALL_SET = 16
#: Components of more documents than this form groups of their own.
LARGE_COMPONENT = 100


def size_classes(percent: int):
    """Ranges (first, last) of set sizes, each about 1.3 times as wide as it begins."""
    low = 1
    for _ in count():
        high = max(low, low * 13 // 10 - 1)
        yield low, high
        low = high + 1


def spare_blocks(low: int, differ: int) -> int:
    """How many blocks to add so that a set of ``low`` tokens hardly ever has more empty ones than that."""
    empty = 1.2 * (differ + 1) * exp(-low / (differ + 1))
    return ceil(empty + 4 * sqrt(empty) + 1) if differ else 0


@lru_cache(maxsize=None)
def sampled_blocks(low: int, differ: int, percent: int) -> tuple[int, int]:
    """Into how many blocks to cut sets of ``low`` tokens or more, and how many blocks to use in all.

    Tokens are hashes, so those that differ, at most ``differ``, fall on the blocks at random.
    Similar sets then agree on a block of two tokens or more, but for ``MISSED``.
    """
    shared = ceil(low * percent / 100)

    def equal(blocks: int) -> float:
        other = 1 - 1 / blocks
        return other**differ * (1 - other**shared - shared / blocks * other ** (shared - 1))

    blocks = max({max(2, round(shared * 4 / quarters)) for quarters in range(2, 40)}, key=equal)
    return blocks, ceil(log(MISSED) / log1p(-equal(blocks)))


def _block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)


def block_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted token set; any two sets at or over ``percent`` similarity share at least one.

    Sets of x <= y tokens that are similar enough differ in at most
    (x + y)(100 - percent)/(100 + percent) tokens.  Each set is cut for its own
    size class and for those in which a larger partner may lie.
    """
    size, keys = len(tokens), []
    sums = mix(tokens)
    for label, (low, high) in enumerate(size_classes(percent)):
        if not size or low * percent > size * 100:
            break
        if high < size:
            continue
        differ = 2 * high * (100 - percent) // (100 + percent)
        cut = _all_blocks(tokens, sums, low, differ) if low < SMALL_SET else _sampled(tokens, sums, *sampled_blocks(low, differ, percent))
        keys.append(mix(cut[1] + mix(cut[0] + np.uint64(label << 40))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _all_blocks(tokens: np.ndarray, sums: np.ndarray, low: int, differ: int) -> tuple[np.ndarray, np.ndarray]:
    """(number, sum of tokens) of the blocks of a small set.

    With more blocks than tokens that may differ, some blocks are equal.  Empty
    blocks count only where a set has more of them than the spare blocks make up for.
    """
    spare = spare_blocks(low, differ)
    blocks = differ + 1 + spare
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(sums)))
    ends = np.searchsorted(_block_of(tokens, blocks), np.arange(blocks + 1, dtype=np.uint64))
    full = ends[1:] > ends[:-1]
    if np.count_nonzero(~full) > spare:
        full[:] = True
    return np.flatnonzero(full).astype(np.uint64), (total[ends[1:]] - total[ends[:-1]])[full]


def _sampled(tokens: np.ndarray, sums: np.ndarray, blocks: int, used: int) -> tuple[np.ndarray, np.ndarray]:
    """(number, sum of tokens) of those of the first ``used`` blocks that hold two tokens or more.

    One frequent token alone brings no sets together.  A set with fewer blocks is
    cut again by other hashes of its tokens.
    """
    cuts = range(-(-used // blocks))
    place = np.concatenate([_block_of(mix(tokens + np.uint64(cut)) if cut else tokens, blocks) + np.uint64(cut * blocks) for cut in cuts])
    inside = np.flatnonzero(place < used)
    inside = inside[np.argsort(place[inside], kind="stable")]
    numbers, starts, counts = np.unique(place[inside], return_index=True, return_counts=True)
    if not len(numbers):
        return numbers, numbers
    return numbers[counts > 1], np.add.reduceat(sums[inside % len(tokens)], starts)[counts > 1]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _summaries(width: int, percent: int):
    def run(batches):
        for batch in batches:
            for rows in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                sets = [shingle_set(text, width) for text in rows.column(1).cast(pa.binary()).to_pylist()]
                digests = [(len(s), *(np.sum(f, dtype=np.uint64).astype(np.int64) for f in (mix(s), mix(s ^ np.uint64(0x5555))))) for s in sets]
                sizes, one, two = (pa.array([d[k] for d in digests], pa.int64()) for k in range(3))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), sizes, one, two, _lists([block_keys(s, percent) for s in sets])],
                    ["doc", "size", "one", "two", "keys"],
                )
    return run


def _token_lists(width: int):
    def run(batches):
        for batch in batches:
            for rows in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                sets = [shingle_set(text, width) for text in rows.column(1).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), _lists(sets)], ["doc", "tokens"])
    return run


def _similar(left: str, right: str, percent: int):
    """Whether two token arrays are similar enough: shared * 100 >= percent * union, in whole numbers."""
    shared = F.size(F.array_intersect(left, right)).cast("long")
    return shared * 100 >= percent * (F.size(left) + F.size(right) - shared)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its id, ``n_shingles``, and ``component_id``, the smallest id reachable through links.

    Two documents link when their sets of distinct ``words``-word shingles have
    a Jaccard similarity of at least ``percent``/100.  A text with fewer words is
    one shingle.  Null texts and texts without words have an empty set and link
    with nothing.  Rows that share an id stay separate rows of one node: they
    get the same component.  Rows with a null id come back with a null
    component.  Other columns are ignored, whatever their names.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    sets = work.keep(
        texts.mapInArrow(_summaries(words, percent), "doc long, size long, one long, two long, keys array<long>"), "sets"
    )
    real = sets.filter("size > 0 and doc is not null")

    # Equal sets are one class, led by the smallest id; only leaders are compared.
    classes = real.groupBy("size", "one", "two").agg(F.min("doc").alias("leader"), F.max("doc").alias("last"))
    copies = work.keep(
        real.select("doc", "size", "one", "two").join(classes.filter("leader < last"), ["size", "one", "two"])
        .filter("doc <> leader").select("doc", "leader"), "copies",
    )
    keys = (
        real.join(copies.select("doc").distinct(), "doc", "left_anti")
        .select("doc", F.explode("keys").alias("key")).repartition("key")
    )
    meeting = keys.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    blocks = work.keep(keys.join(meeting.select("key", "first"), "key"), "blocks")

    members = texts.join(blocks.select("doc").distinct(), "doc", "left_semi")
    tokens = work.keep(members.mapInArrow(_token_lists(words), "doc long, tokens array<long>").filter("size(tokens) > 0"), "tokens")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        both = pairs.join(tokens.select(F.col("doc").alias("src"), F.col("tokens").alias("a")), "src").join(
            tokens.select(F.col("doc").alias("dst"), F.col("tokens").alias("b")), "dst"
        )
        return work.keep(both.filter(_similar("a", "b", percent)).select("src", "dst"), name)

    # Groups of similar documents: each is compared with that first document of its blocks with which it shares most of them.
    firsts = blocks.filter("doc <> first").groupBy("doc", "first").agg(F.count("*").alias("shared"))
    nearest = firsts.groupBy(F.col("doc").alias("src")).agg(F.max(F.struct("shared", "first")).alias("most"))
    stars = verified(nearest.select("src", F.col("most.first").alias("dst")), "stars")
    groups = connected_components(stars, work.keep)
    matrix = _token_groups(blocks, tokens, groups, work)
    more = work.keep(_open_groups(tokens, matrix, percent, work), "more")

    links = stars.unionByName(more).unionByName(copies.select(F.col("doc").alias("src"), F.col("leader").alias("dst")))
    found = connected_components(links, work.keep)
    return sets.join(found.withColumnRenamed("node", "doc"), "doc", "left").select(
        F.col("doc").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def _token_groups(blocks: DataFrame, tokens: DataFrame, groups: DataFrame, work: Workspace) -> DataFrame:
    """(key, side, doc, component) for documents of blocks in which several components meet.

    ``side`` names a document's group.  Large components form groups of their
    own; all other documents are grouped by the fullest block they are in, so
    that those sharing a passage lie together.  Groups are cut into parts of
    about ``GROUP_TOKENS`` tokens, so none grows with the data.
    """
    placed = blocks.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("docs")).filter("low < high")
    meeting = work.keep(placed.join(mixed.select("key", "docs"), "key").select("key", "docs", "doc", "component"), "meeting")

    fullest = meeting.groupBy("doc", "component").agg(F.max(F.struct("docs", "key")).alias("fullest"))
    weights = fullest.groupBy("component").agg(F.count("*").alias("weight"))
    large = F.col("weight") > LARGE_COMPONENT
    homes = fullest.join(weights, "component").join(tokens.select("doc", F.size("tokens").alias("size")), "doc").select(
        "doc", "size", large.alias("large"), F.when(large, F.col("component")).otherwise(F.col("fullest.key")).alias("home")
    )
    totals = homes.groupBy("large", "home").agg(F.sum("size").alias("total"))
    part = F.pmod(F.xxhash64("doc"), F.ceil(F.col("total") / GROUP_TOKENS))
    sides = homes.join(totals, ["large", "home"]).select("doc", F.struct("total", "large", "home", part.alias("part")).alias("side"))
    return work.keep(meeting.join(sides, "doc").select("key", "side", "doc", "component"), "groups")


def _open_groups(tokens: DataFrame, matrix: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Links (src, dst) between documents of different components whose groups meet in a block.

    The documents of the smaller group are the queries to the other, so little is
    sent for each pair of groups.  The other group is opened for a query only if
    its token union holds enough of the query's tokens.
    """
    members = matrix.select("side", "doc", "component").distinct().join(tokens, "doc")
    stored = work.keep(
        members.groupBy("side").agg(F.collect_list(F.struct("doc", "component", "tokens")).alias("members"))
        .withColumn("union", F.array_sort(F.array_distinct(F.flatten("members.tokens")))), "unions",
    )
    columns = matrix.select("key", "side").distinct()
    one_component = F.col("side.large") & F.col("other.large") & (F.col("side.home") == F.col("other.home"))
    meets = columns.join(columns.withColumnRenamed("side", "other"), "key").filter((F.col("side") <= F.col("other")) & ~one_component)
    pairs = meets.select("side", "other").distinct().join(stored.select("side", F.col("members").alias("queries")), "side").join(
        stored.withColumnRenamed("side", "other"), "other"
    )
    return pairs.select("queries", "members", "union").mapInArrow(_compare(percent), "src long, dst long")


def _compare(percent: int):
    def counts(flat, known, sizes):
        """How many tokens of each set (one after the other in ``flat``, none empty) are in the sorted ``known``."""
        found = known[np.minimum(np.searchsorted(known, flat), len(known) - 1)] == flat
        return np.add.reduceat(found.astype(np.int64), np.cumsum([0, *sizes[:-1]]))

    def columns(members):
        sets = members.values.field("tokens")
        ids = (members.values.field(name).to_numpy() for name in ("doc", "component"))
        return *ids, sets.flatten().to_numpy(), sets.value_lengths().to_numpy().astype(np.int64)

    def run(batches):
        for batch in batches:
            src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for queries, members, union in zip(*batch.columns, strict=True):
                asking, own, tokens, lengths = columns(queries)
                docs, others, flat, sizes = columns(members)
                shared, ends = counts(tokens, union.values.to_numpy(), lengths), np.cumsum(lengths)
                for k in np.flatnonzero(shared * 100 >= percent * np.maximum(lengths, sizes.min())):
                    both = counts(flat, np.sort(tokens[ends[k] - lengths[k] : ends[k]]), sizes)
                    near = docs[(both * 100 >= percent * (lengths[k] + sizes - both)) & (others != own[k])]
                    src.append(np.full(len(near), asking[k]))
                    dst.append(near)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])
    return run
