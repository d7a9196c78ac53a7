"""Quality rules: counts of odd text features, and the perplexity of a language model.

Each language gets an n-gram model of its own characters with modified
Kneser-Ney smoothing, counted over every document. No text is judged by its own
n-grams: documents fall into two halves by a hash of their text, so that copies
stay together, and each half is scored by the model of the other one.

The model is a table that grows with the corpus and is never held as a whole.
Blocks of documents ask it for the n-grams that they hold, and the answers meet
the blocks again. A document is rejected when the perplexity of its whole text, for a
character or for a word, lies outside the band of its language. So an ordinary
opening doesn't save a text that is mostly junk, and neither do regular
characters that make its words too long or too short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.repeats import pack_rows, unpack_block
from daybook.llm.text import column_bytes, gram_hashes, mix, ranges, span_hashes, text_blocks, word_spans
from daybook.sources.workspace import stage

#: Characters of an n-gram. The last one is predicted from the others.
ORDER = 4
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Text handled at a time. Counts and scores take many arrays of its length, times eight.
BLOCK_BYTES = 1 << 18

#: Text whose n-grams are asked for together, so that frequent ones are asked for once.
ASKING_BYTES = 16 << 20

#: Counted n-grams that a task holds before it adds up equal ones.
ROWS_HELD = 1_000_000

#: Characters that Unicode has room for; one that a model never met is any of them.
CHARACTERS = 1_112_064

#: A band reaches this many typical deviations to either side of the language's median.
BAND_WIDTH = 6.0

#: What is held against a band.
PERPLEXITIES = ("log_perplexity", "log_word_perplexity")

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _gram_keys(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of every :data:`ORDER` neighbours among the characters that start at ``begins``."""
    codes = data[begins].astype(np.uint64)
    lengths = np.diff(begins, append=len(data))
    for i in range(1, 4):
        longer = np.flatnonzero(lengths > i)
        codes[longer] = (codes[longer] << np.uint64(8)) | data[begins[longer] + i]
    return gram_hashes(codes, ORDER)


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


def _grams(offsets: np.ndarray, data: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, ...]:
    """The n-gram that ends with each character: its key, its first byte and end in ``data``, all that data, and characters in each text.

    Line breaks stand before a text. ``languages`` has a number for each text.
    """
    lead = ORDER - 1
    lengths = np.diff(offsets)
    bounds = offsets + lead * np.arange(len(offsets))
    padded = np.full(bounds[-1], 10, np.uint8)
    padded[ranges(bounds[:-1] + lead, lengths)] = data
    begins = _character_starts(padded)
    firsts = np.searchsorted(begins, bounds)
    characters = np.diff(firsts) - lead
    grams = ranges(firsts[:-1], characters)
    keys = _gram_keys(padded, begins)[grams] + np.repeat(_language_keys(languages), characters)
    return keys, begins[grams], np.r_[begins, len(padded)][grams + ORDER], padded, characters


def _language_keys(languages: np.ndarray) -> np.ndarray:
    return languages.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _language_codes(column: pa.Array, known: dict[str, int]) -> np.ndarray:
    encoded = column.fill_null("").dictionary_encode()
    codes = [known.setdefault(name, len(known)) for name in encoded.dictionary.to_pylist()]
    return np.array(codes, np.int64)[encoded.indices.to_numpy(zero_copy_only=False)]


def _equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal ``keys`` together, and where each run of equal ones begins in it.

    Numbers sort faster than their places do, so places stand in the last bits. Keys
    that differ only there may part a run in two.
    """
    bits = np.uint64(len(keys).bit_length())
    order = np.sort((keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64))
    order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = keys[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])


def _count_batches(batches):
    known: dict[str, int] = {}
    held, rows = [], 0

    def merged():
        keys, counts, languages = (np.concatenate([part[i] for part in held]) for i in range(3))
        order, first = _equal_runs(keys)
        kept = order[first]
        texts = pa.concat_arrays([part[3] for part in held]).take(pa.array(kept))
        return keys[kept], np.add.reduceat(counts[order], first), languages[kept], texts

    for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
        offsets, data = column_bytes(block.column("text"))
        if not len(data):
            continue
        languages = _language_codes(block.column("lang"), known)
        keys, starts, ends, data, characters = _grams(offsets, data, languages)
        order, runs = _equal_runs(keys)
        first = order[runs]
        keys, starts, lengths = keys[first], starts[first], ends[first] - starts[first]
        bounds = np.r_[0, np.cumsum(lengths)].astype(np.int32)
        grams = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(data[ranges(starts, lengths)]))
        languages = np.repeat(languages, characters)[first]
        held.append((keys, np.diff(runs, append=len(order)), languages, grams))
        rows += len(keys)
        if rows > ROWS_HELD:
            held = [merged()]
            rows = len(held[0][0])
    if held:
        _, counts, languages, grams = merged()
        names = pa.array(list(known), pa.string())
        yield pa.record_batch([names.take(pa.array(languages)), grams, pa.array(counts)], names=["lang", "gram", "n"])


def _asking_blocks(batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a task in numbered blocks of about :data:`ASKING_BYTES` of text."""
    number = TaskContext.get().partitionId() << 32
    held, size = [], 0
    for rows in text_blocks(batches, block_bytes=ASKING_BYTES):
        held.append(rows)
        size += int(column_bytes(rows.column("text"))[0][-1])
        if size >= ASKING_BYTES:
            yield number, pa.concat_batches(held)
            number, held, size = number + 1, [], 0
    if held:
        yield number, pa.concat_batches(held)


def block_grams(docs: DataFrame) -> DataFrame:
    """How often each block of ``docs`` (``text, lang``) holds each n-gram: ``block, lang, gram, n``."""

    def count(batches):
        for number, rows in _asking_blocks(batches):
            for counted in _count_batches([rows]):
                yield pa.record_batch(
                    [pa.array(np.full(counted.num_rows, number)), *counted.columns], names=["block", "lang", "gram", "n"]
                )

    return docs.mapInArrow(count, "block long, lang string, gram string, n long")


def other_half(counts: DataFrame) -> DataFrame:
    """``lang, gram, n`` with the counts of the other half of each language, 0 where it lacks the n-gram.

    ``lang`` begins with 0 or 1 for the half.
    """
    halves = [F.sum(F.when(F.left("lang", F.lit(1)) == half, F.col("n")).otherwise(0)) for half in ("0", "1")]
    language = F.expr("substring(lang, 2)").alias("language")
    both = counts.groupBy(language, "gram").agg(halves[0].alias("n0"), halves[1].alias("n1"))
    swapped = F.array(*(F.struct(F.lit(half).alias("half"), F.col(n).alias("n")) for half, n in (("0", "n1"), ("1", "n0"))))
    return both.select("language", "gram", F.inline(swapped)).select(F.concat("half", "language").alias("lang"), "gram", "n")


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Log probability of each n-gram's last character after the others: ``lang, gram, logp``.

    Below the longest n-grams, an n-gram counts once for every different
    character that precedes it. Each order takes three discounts from its own
    counts of counts; where these give none, 0.5, 1 and 1.5. An n-gram with a count
    of 0 gets the probability that shorter ones leave to it.
    """
    orders = {ORDER: stage(counts, "counts")}
    for size in range(ORDER - 1, 0, -1):
        suffix = F.right("gram", F.lit(size)).alias("gram")
        orders[size] = orders[size + 1].groupBy("lang", suffix).agg(F.count_if(F.col("n") > 0).alias("n"))
    model = None
    for size in range(1, ORDER + 1):
        seen = [F.count_if(F.col("n") == i).cast("double") for i in (1, 2, 3, 4)]
        y = F.try_divide(seen[0], seen[0] + 2 * seen[1])
        found = [i - (i + 1) * y * F.try_divide(seen[i], seen[i - 1]) for i in (1, 2, 3)]
        discounts = orders[size].groupBy("lang").agg(
            *(F.when((d > 0) & (d < i), d).otherwise(i / 2).alias(f"d{i}") for i, d in enumerate(found, 1))
        )
        off = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2"))
        history = Window.partitionBy("lang", F.left("gram", F.lit(size - 1)))
        table = (
            orders[size]
            .join(F.broadcast(discounts), "lang")
            .withColumn("off", off.otherwise(F.col("d3")))
            .withColumn("total", F.sum("n").over(history))
            # After characters that the model never met, shorter n-grams decide alone.
            .withColumn("spare", F.coalesce(F.try_divide(F.sum("off").over(history), F.col("total")), F.lit(1.0)))
        )
        own = F.coalesce(F.try_divide(F.col("n") - F.col("off"), F.col("total")), F.lit(0.0))
        if model is None:
            model = table.select("lang", "gram", (own + F.col("spare") / CHARACTERS).alias("p"))
        else:
            shorter = model.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
            table = table.withColumn("suffix", F.right("gram", F.lit(size - 1)))
            model = table.join(shorter, ["lang", "suffix"]).select(
                "lang", "gram", (own + F.col("spare") * F.col("shorter")).alias("p")
            )
    return model.select("lang", "gram", F.ln("p").alias("logp"))


def _repeated_words(rows: np.ndarray, hashes: np.ndarray, word_rows: np.ndarray) -> np.ndarray:
    """Words of each row inside word windows that the row holds at least twice."""
    windows = gram_hashes(hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(word_rows[: len(windows)] == word_rows[len(word_rows) - len(windows) :])
    keys = mix(windows[inside] + word_rows[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = inside[order[np.r_[False, same] | np.r_[same, False]]] if len(order) else inside
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + REPEAT_WINDOW, -1)
    covered = np.r_[0, np.cumsum(np.cumsum(change[:-1]) > 0)]
    return covered[rows[1:]] - covered[rows[:-1]]


def _repeated_lines(offsets: np.ndarray, data: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines of each row that hold a word and equal an earlier line of the row."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.r_[offsets[:-1], breaks + 1])
    ends = np.sort(np.r_[offsets[1:], breaks])
    # A row's last line ends with the row, any other with its line break: sorted, both lists pair up.
    with_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    keys = mix(span_hashes(data, starts, ends) + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(rows[again], minlength=len(offsets) - 1)


def text_features(offsets: np.ndarray, data: np.ndarray) -> dict[str, np.ndarray]:
    """Word, character, symbol and repetition counts of every row."""
    starts, ends, rows = word_spans(offsets, data)
    hashes = span_hashes(data, starts, ends)
    word_rows = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    separators = (data == 32) | ((data >= 9) & (data <= 13))
    per_row = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][offsets])
    return {
        "n_words": np.diff(rows),
        "word_chars": per_row(~separators & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(_SYMBOLS[data]),
        "n_dup_lines": _repeated_lines(offsets, data, starts),
        "n_repeat_words": _repeated_words(rows, hashes, word_rows),
    }


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the feature counts and the log perplexity of a character and of a word (null without any)."""
    half = F.when(F.xxhash64("text") % 2 == 0, "0").otherwise("1")
    named = docs.select(F.col("doc_id").cast("long"), "text", F.concat(half, F.coalesce("lang", F.lit(""))).alias("lang"))
    # Blocks are formed twice; in this order they hold the same rows each time.
    named = named.sortWithinPartitions("doc_id", "lang", "text")
    asked = stage(block_grams(named), "asked")
    model = kneser_ney(other_half(asked))
    answers = asked.join(model, ["lang", "gram"]).groupBy("block").agg(
        F.collect_list(F.struct("lang", "gram", F.col("logp").cast("float").alias("logp"))).alias("answers")
    )

    def pack(batches):
        for number, rows in _asking_blocks(batches):
            yield pa.record_batch([pa.array([number]), pa.array([pack_rows(rows)])], names=["block", "data"])

    def score(batches):
        for batch in batches:
            for data, answers in zip(batch.column("data"), batch.column("answers")):
                known: dict[str, int] = {}
                keys, logp = np.zeros(1, np.uint64), np.zeros(1, np.float32)
                if answers.is_valid:
                    languages, grams, logp = answers.values.flatten()
                    _, letters = column_bytes(grams)
                    keys = _gram_keys(letters, _character_starts(letters))[::ORDER]
                    keys = keys + _language_keys(_language_codes(languages, known))
                    order = np.argsort(keys)
                    keys, logp = keys[order], logp.to_numpy()[order]
                for block in text_blocks([unpack_block(data.as_py())], block_bytes=BLOCK_BYTES):
                    yield scored(block, known, keys, logp)

    def scored(block, known, keys, logp):
        offsets, data = column_bytes(block.column("text"))
        found = text_features(offsets, data)
        asked, _, _, _, lengths = _grams(offsets, data, _language_codes(block.column("lang"), known))
        order, runs = _equal_runs(asked)
        each = np.zeros(len(asked))
        if len(asked):
            each[order] = np.repeat(logp[np.searchsorted(keys, asked[order[runs]])], np.diff(runs, append=len(asked)))
        sums = np.diff(np.r_[0, np.cumsum(each)][np.r_[0, np.cumsum(lengths)]])
        return pa.record_batch(
            [block.column("doc_id"), pc.utf8_slice_codeunits(block.column("lang"), 1)]
            + [pa.array(x, pa.int64()) for x in found.values()]
            + [pa.array(-sums / np.maximum(units, 1), mask=units == 0) for units in (lengths, found["n_words"])],
            names=["doc_id", "lang", *found, *PERPLEXITIES],
        )

    packed = named.mapInArrow(pack, "block long, data binary")
    return packed.join(answers, "block", "left").select("data", "answers").mapInArrow(
        score,
        "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, log_perplexity double, log_word_perplexity double",
    )


def perplexity_bands(scores: DataFrame, width: float = BAND_WIDTH, measure: str = PERPLEXITIES[0]) -> DataFrame:
    """``lang, lower, upper`` for the column ``measure``: the language's median plus and minus ``width`` typical deviations.

    The typical deviation is the median distance from the median, over all
    documents of the language that pass the simple rules.
    """
    passed = scores.filter(~F.col("base_failed"))
    middles = passed.groupBy("lang").agg(F.percentile_approx(measure, 0.5, 10000).alias("middle"))
    distance = F.abs(F.col(measure) - F.col("middle"))
    spread = (
        passed.join(F.broadcast(middles), "lang")
        .groupBy("lang", "middle")
        .agg(F.greatest(F.percentile_approx(distance, 0.5, 10000), F.lit(0.01)).alias("spread"))
    )
    return spread.select(
        "lang",
        (F.col("middle") - width * F.col("spread")).alias("lower"),
        (F.col("middle") + width * F.col("spread")).alias("upper"),
    )


def judge_quality(docs: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """One verdict per row of ``docs`` (``doc_id, text, lang``; other columns are ignored).

    Returns ``doc_id``, the feature counts, ``base_failed`` (under 10 words, or
    over 20 % of the words in repeated five-word windows),
    ``log_perplexity``, ``log_word_perplexity`` and ``kept``. A null text counts as no words and fails; a null language is
    a language of its own. Repeated rows each get their verdict. An empty table
    gives an empty result.
    """
    docs = docs.select("doc_id", "text", "lang")
    scores = score_documents(docs)
    scores = scores.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    scores = stage(scores, "scores")
    judged, kept = scores, ~F.col("base_failed")
    for measure in PERPLEXITIES:
        judged = judged.join(F.broadcast(perplexity_bands(scores, width, measure)), "lang", "left")
        inside = F.coalesce(F.col(measure).between(F.col("lower"), F.col("upper")), F.lit(True))
        judged = judged.withColumn(f"{measure}_fits", inside).drop("lower", "upper")
        kept &= F.col(f"{measure}_fits")
    return judged.withColumn("kept", kept).drop("lang", *(f"{measure}_fits" for measure in PERPLEXITIES))
