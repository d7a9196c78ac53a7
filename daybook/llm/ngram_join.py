"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

If two sets are similar enough, any k more than the usual prefix of each, in one
global order, hold k common tokens. Any order will do; here the tokens that the
corpus holds most often come last, so that few prefixes hold them. So documents
are indexed by the single rare tokens of that extended prefix, and by pairs of its
frequent tokens (k is 2): a similar pair shares a rare token or a pair of frequent
ones.

Documents under the same index entry are compared by size and by a parity bitmap
of their sets, which bounds the number of differing tokens from below. What is
left forms small clusters, where whole sets are intersected. Equal sets are merged
first, and only links that join clusters are kept, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.groups import FEW, connected_components, link_groups, merge_labels, spread_pairs, star_edges, stars
from daybook.llm.repeats import _each_row, shared_flags, shared_hashes, stage_blocks, unpack_block
from daybook.llm.text import column_bytes, gram_hashes, mix, ranges, span_hashes, word_spans
from daybook.sources.workspace import stage

#: Tokens in more documents than this are indexed in pairs.
FREQUENT = 100

#: Counters for the tokens of all documents, and how many of them are added up at once.
COUNTERS = 1 << 20
COUNTERS_AT_A_TIME = 1 << 13

#: Documents compared in one task; larger groups are cut into tiles.
GROUP_ROWS = 4000

#: The same for comparing whole sets, which fills a matrix of two tiles by two.
SET_ROWS = 2000

_COLUMNS_AT_A_TIME = 1024

_WORDS_AT_A_TIME = 1 << 20

#: Text whose n-grams are found at once; longer single texts are handled whole.
_BYTES_AT_A_TIME = 1 << 19


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def shingle_sets(offsets: np.ndarray, data: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of every text as ascending hashes, and where each text's set begins.

    A text of fewer words has its whole sequence as its one n-gram.
    """
    cuts = np.searchsorted(offsets, np.arange(_BYTES_AT_A_TIME, len(data), _BYTES_AT_A_TIME), side="right") - 1
    cuts = np.unique(np.r_[0, cuts, len(offsets) - 1])
    if len(cuts) < 3:
        return _shingle_sets(offsets, data, words)
    parts = [
        _shingle_sets(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]], words)
        for a, b in zip(cuts[:-1], cuts[1:])
    ]
    sizes = np.concatenate([np.diff(sets) for _, sets in parts])
    return np.concatenate([values for values, _ in parts]), np.r_[0, np.cumsum(sizes)]


def _shingle_sets(offsets: np.ndarray, data: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    data = _lower(data)
    starts, ends, rows = word_spans(offsets, data)
    hashes = span_hashes(data, starts, ends)
    n = np.diff(rows)
    grams = gram_hashes(hashes, words)
    owners = np.repeat(np.arange(len(n)), np.maximum(n - words + 1, 0))
    values = grams[ranges(rows[:-1], np.maximum(n - words + 1, 0))]
    short = np.flatnonzero((n > 0) & (n < words))
    whole = [gram_hashes(hashes[rows[i] : rows[i + 1]], n[i])[0] + np.uint64(n[i]) for i in short]
    owners, values = np.r_[owners, short], np.r_[values, np.array(whole, np.uint64)]
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    new = np.r_[True, (owners[1:] != owners[:-1]) | (values[1:] != values[:-1])][: len(values)]
    owners, values = owners[new], values[new]
    return values, np.searchsorted(owners, np.arange(len(n) + 1))


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(COUNTERS)).astype(np.int64)


def token_counts(blocks: DataFrame, words: int) -> np.ndarray:
    """How many sets of the whole corpus hold the tokens of each counter.

    Tokens that share a counter count together, so the result has one size for any
    corpus. A common token still stands out from the even sum of many rare ones.
    """

    def count(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for row in _each_row(batches):
            values, _ = shingle_sets(*column_bytes(unpack_block(row["data"]).column("text")), words)
            counts += np.bincount(_counter(values), minlength=COUNTERS)
        parts = counts.astype("<u4").reshape(-1, COUNTERS_AT_A_TIME)
        yield pa.record_batch(
            [pa.array(np.arange(len(parts))), pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts], pa.binary())],
            names=["part", "counts"],
        )

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS_AT_A_TIME, np.int64)
        for part in table.column("counts"):
            total += np.frombuffer(pa.decompress(part.as_py(), 4 * COUNTERS_AT_A_TIME, "zstd"), "<u4")
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part long, counts binary"
    counted = blocks.select("data").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    counts = np.zeros((COUNTERS // COUNTERS_AT_A_TIME, COUNTERS_AT_A_TIME), np.int64)
    for row in counted.collect():
        counts[row.part] = np.frombuffer(row.counts, np.int64)
    return counts.ravel()


def _prefixes(values: np.ndarray, sets: np.ndarray, percent: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of every set's extended prefix among ``values``, and their number per set.

    Tokens count in order of their counter in ``counts`` and then of their hash.
    """
    sizes = np.diff(sets)
    lengths = np.minimum(sizes, sizes + (-percent * sizes) // 100 + 2)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((counts[_counter(values)], owners))
    return order[ranges(sets[:-1], lengths)], lengths


def _bitmap(tokens: np.ndarray) -> bytes:
    """One bit for each remainder of the tokens: whether an odd number of them has it."""
    bits = max(256, 1 << (len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((mix(tokens) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def _sketches(blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: the size, sums and bitmap of its set, and the prefix tokens that other documents share."""
    counts = blocks.sparkSession.sparkContext.broadcast(token_counts(blocks, words))

    def sets_of(docs):
        return shingle_sets(*column_bytes(docs.column("text")), words)

    def prefix(docs):
        values, sets = sets_of(docs)
        return values[_prefixes(values, sets, percent, counts.value)[0]]

    def sketch(batches):
        for row in _each_row(batches):
            docs = unpack_block(row["data"])
            values, sets = sets_of(docs)
            places, lengths = _prefixes(values, sets, percent, counts.value)
            shared = shared_flags(values[places], row["shared"], row["buckets"])
            tokens = values[places[shared]].view(np.int64)
            bounds = np.r_[0, np.cumsum(shared)][np.r_[0, np.cumsum(lengths)]]
            sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(values))]
            pairs = list(zip(sets[:-1], sets[1:]))
            yield pa.record_batch(
                [
                    docs.column("doc_id"),
                    pa.array(np.diff(sets)),
                    pa.array((sums[sets[1:]] - sums[sets[:-1]]).view(np.int64)),
                    pa.array([int(np.bitwise_xor.reduce(values[a:b]).view(np.int64)) if b > a else 0 for a, b in pairs]),
                    pa.array([_bitmap(values[a:b]) if b > a else b"" for a, b in pairs], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens)),
                ],
                names=["doc_id", "n_shingles", "total", "parity", "bitmap", "tokens"],
            )

    # A block without any shared token still has its documents to report.
    asking = blocks.join(shared_hashes(blocks, prefix, 0.03), "block", "left").select(
        "data", F.coalesce("shared", F.array().cast("array<struct<bucket:int,bits:binary,frequent:binary>>")).alias("shared"), F.coalesce("buckets", F.lit(1)).alias("buckets")
    )
    return stage(
        asking.mapInArrow(
            sketch, "doc_id long, n_shingles long, total long, parity long, bitmap binary, tokens array<long>"
        ),
        "sketches",
    )


def index_entries(sets: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``entry, doc_id`` for sets (``doc_id, tokens``): rare tokens alone, frequent ones in pairs.

    Of entries that list the same documents one is kept.
    """
    listed = sets.select("doc_id", F.explode("tokens").alias("token"))
    common = listed.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    listed = stage(listed.join(common, "token"), "tokens")
    singles = listed.filter(F.col("n") <= frequent).select(F.col("token").alias("entry"), "doc_id")
    several = listed.filter(F.col("n") > frequent).groupBy("doc_id").agg(F.sort_array(F.collect_list("token")).alias("t"))
    pairs = F.expr(
        "explode(flatten(transform(sequence(1, size(t) - 1),"
        " i -> transform(slice(t, i + 1, size(t) - i), y -> xxhash64(t[i - 1], y)))))"
    )
    entries = stage(singles.union(several.filter("size(t) > 1").select(pairs.alias("entry"), "doc_id")), "entries")
    lists = entries.groupBy("entry").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y")
    )
    kept = lists.filter("n > 1").groupBy("n", "x", "y").agg(F.min("entry").alias("entry"))
    return entries.join(kept.select("entry", "n"), "entry")


def _fold(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps by as many remainders as ``width`` words hold."""
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)


def _by_bitmap(percent: int):
    """Links documents whose sizes and bitmaps don't rule out the similarity.

    Returns the comparison of one group, and that of many small groups at once.
    """

    def near(ours, theirs, sizes):
        differ = np.bitwise_count(ours ^ theirs).sum(axis=1, dtype=np.int64)
        return differ * (100 + percent) <= (100 - percent) * sizes

    def compare_few(rows: pa.RecordBatch) -> pa.RecordBatch:
        keys, docs, sizes = (rows.column(c).to_numpy() for c in ("meeting", "doc_id", "n_shingles"))
        pairs = [np.flatnonzero(keys[apart:] == keys[:-apart]) for apart in range(1, min(FEW, len(keys)))]
        one = np.concatenate(pairs)
        other = one + np.repeat(np.arange(1, len(pairs) + 1), [len(x) for x in pairs])
        larger = sizes[one] > sizes[other]
        one, other = np.where(larger, other, one), np.where(larger, one, other)
        alike = 100 * sizes[one] >= percent * sizes[other]
        one, other = one[alike], other[alike]
        # Documents that meet in several groups are compared once.
        _, places = np.unique(docs, return_inverse=True)
        once = np.unique(places[one] * len(docs) + places[other], return_index=True)[1]
        one, other = one[once], other[once]
        offsets, data = column_bytes(rows.column("bitmap"))
        words, firsts, widths = data.view(np.uint64), offsets[:-1] // 8, np.diff(offsets) // 8
        linked = np.zeros(len(one), bool)
        for width, longer in np.unique(np.c_[widths[one], widths[other]], axis=0):
            which = np.flatnonzero((widths[one] == width) & (widths[other] == longer))
            step = max(1, _WORDS_AT_A_TIME // int(longer))
            for at in range(0, len(which), step):
                some = which[at : at + step]
                ours = words[firsts[one[some], None] + np.arange(width)]
                theirs = words[firsts[other[some], None] + np.arange(longer)]
                linked[some] = near(ours, _fold(theirs, width), sizes[one[some]] + sizes[other[some]])
        return stars(docs[one[linked]], docs[other[linked]])

    def compare(group: pa.RecordBatch) -> pa.RecordBatch:
        sizes = group.column("n_shingles").to_numpy()
        order = np.argsort(sizes, kind="stable")
        sizes, docs, tiles = sizes[order], group.column("doc_id").to_numpy()[order], group.column("tile").to_numpy()[order]
        maps = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("bitmap").take(pa.array(order))]
        widths = np.array([len(x) for x in maps])
        stacked = {w: np.stack([m for m in maps if len(m) == w]) for w in np.unique(widths)}
        starts = {w: int(np.searchsorted(widths, w)) for w in stacked}
        split = tiles.min() != tiles.max()
        labels = np.arange(len(docs))

        def links():
            for i in range(len(docs) - 1):
                to = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
                for width, bitmaps in stacked.items():
                    a, b = max(i + 1, starts[width]), min(to, starts[width] + len(bitmaps))
                    if a >= b:
                        continue
                    # Joined documents need no further link.
                    apart = labels[a:b] != labels[i]
                    if split:
                        apart &= tiles[a:b] != tiles[i]
                    others = a + np.flatnonzero(apart)
                    if len(others):
                        theirs = _fold(bitmaps[others - starts[width]], widths[i])
                        yield i, others[near(maps[i], theirs, sizes[i] + sizes[others])]

        return star_edges(docs, merge_labels(labels, links()))

    return compare, compare_few


def _by_sets(percent: int):
    """Links documents whose whole sets are similar enough."""

    def compare(group: pa.RecordBatch) -> pa.RecordBatch:
        docs, tiles = group.column("doc_id").to_numpy(), group.column("tile").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        owners = np.repeat(np.arange(len(sets)), sizes)
        _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts[places] > 1
        columns = np.cumsum(counts > 1)[places[shared]] - 1
        owners = owners[shared]
        order = np.argsort(columns, kind="stable")
        owners, columns = owners[order], columns[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, _COLUMNS_AT_A_TIME):
            a, b = np.searchsorted(columns, [first, first + _COLUMNS_AT_A_TIME])
            held = np.zeros((len(sets), min(_COLUMNS_AT_A_TIME, int(columns[b - 1]) - first + 1)), np.float32)
            held[owners[a:b], columns[a:b] - first] = 1
            common += held @ held.T
        split = tiles.min() != tiles.max()

        def links():
            for i in range(len(sets) - 1):
                both = common[i, i + 1 :].astype(np.int64)
                near = 100 * both >= percent * (sizes[i] + sizes[i + 1 :] - both)
                if split:
                    near &= tiles[i + 1 :] != tiles[i]
                if near.any():
                    yield i, i + 1 + np.flatnonzero(near)

        return star_edges(docs, merge_labels(np.arange(len(docs)), links()))

    return compare


def _cluster_sets(blocks: DataFrame, clusters: DataFrame, words: int) -> DataFrame:
    """``cluster, doc_id, shingles`` for the documents in ``clusters`` (``doc_id, cluster, block``)."""
    wanted = clusters.groupBy("block").agg(F.collect_list(F.struct("doc_id", "cluster")).alias("wanted"))

    def emit(batches):
        for row in _each_row(batches):
            cluster_of = {x["doc_id"]: x["cluster"] for x in row["wanted"]}
            docs = unpack_block(row["data"])
            ids = docs.column("doc_id").to_pylist()
            rows = [i for i, doc in enumerate(ids) if doc in cluster_of]
            docs = docs.take(pa.array(rows))
            values, sets = shingle_sets(*column_bytes(docs.column("text")), words)
            yield pa.record_batch(
                [
                    pa.array([cluster_of[ids[i]] for i in rows], pa.int64()),
                    docs.column("doc_id"),
                    pa.array([values[a:b].tobytes() for a, b in zip(sets[:-1], sets[1:])], pa.binary()),
                ],
                names=["cluster", "doc_id", "shingles"],
            )

    return blocks.join(wanted, "block").select("data", "wanted").mapInArrow(emit, "cluster long, doc_id long, shingles binary")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (``doc_id, text``) that links of similar pairs join.

    Returns ``doc_id, n_shingles, component_id``. Two documents link when their
    sets of ``words``-word n-grams, in lower case, have a Jaccard similarity of at
    least ``percent`` %. ``component_id`` is the smallest ``doc_id`` that links lead
    to. Without words a document links with nothing. A row without ``doc_id`` links
    with nothing either and has no component. Rows with one ``doc_id`` count as one
    document with all their links. An empty table gives an empty result.
    """
    blocks = stage_blocks(docs)
    sketches = _sketches(blocks, words, percent)
    whole = sketches.filter("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "total", "parity"]
    first = F.min(F.struct("doc_id", "bitmap", "tokens")).alias("first")
    distinct = stage(whole.groupBy(*same).agg(first).select(*same, "first.*"), "distinct")
    entries = index_entries(distinct.select("doc_id", "tokens"))
    rows = entries.join(distinct.select("doc_id", "n_shingles", "bitmap"), "doc_id")
    sizes = entries.select("entry", "n").distinct()
    compare, compare_few = _by_bitmap(percent)
    met = spread_pairs(rows.drop("n"), ["entry"], "doc_id", sizes, GROUP_ROWS)
    near = link_groups(met, compare, compare_few=compare_few)
    clusters = connected_components(near).withColumnsRenamed({"node": "doc_id", "component": "cluster"})
    places = stage(blocks.select("block", "data").mapInArrow(_doc_blocks, "doc_id long, block long"), "places")
    clusters = stage(clusters.join(places, "doc_id"), "clusters")
    sets = _cluster_sets(blocks, clusters, words)
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    links = link_groups(spread_pairs(sets, ["cluster"], "doc_id", sizes, SET_ROWS), _by_sets(percent))
    # Equal sets link with the first document that has them.
    copies = whole.join(distinct.select(*same, F.col("doc_id").alias("b")), same).select(F.col("doc_id").alias("a"), "b")
    components = connected_components(links.union(copies))
    found = sketches.select("doc_id", "n_shingles").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _doc_blocks(batches):
    for row in _each_row(batches):
        docs = unpack_block(row["data"])
        yield pa.record_batch([docs.column("doc_id"), pa.array([row["block"]] * len(docs), pa.int64())], names=["doc_id", "block"])
