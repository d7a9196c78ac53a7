"""Alignment of two tokenizers against a plain version that compares all tokens of a text."""

from collections import Counter
from hashlib import sha256

import sentencepiece
import tokenizers

from daybook.llm.sentence_pieces import model_file
from daybook.llm.token_alignment import align_tokenizers, byte_level_tokens, piece_tokens
from daybook.llm.tokens import tokenizer_file
from tests.llm.texts import SCHEMA, documents


def spans(tokens):
    """Ids with their first byte and end; ``tokens`` are pairs of id and bytes."""
    at, found = 0, []
    for i, token in tokens:
        found.append((i, at, at + len(token)))
        at += len(token)
    return found


def expected(rows):
    with open(tokenizer_file(), encoding="utf-8") as file:
        spelled_a = byte_level_tokens(file.read())
    a = tokenizers.Tokenizer.from_file(tokenizer_file())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=model_file())
    spelled_b = piece_tokens(b)
    links, groups, sizes = {}, {}, {}
    for place, (_, text, *_) in enumerate(rows):
        whole = b" " + (text or "").encode()
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        side_a, side_b = spans([(i, spelled_a[i]) for i in ids_a]), spans([(i, spelled_b[i]) for i in ids_b])
        spells = all(b"".join(t[i] for i in ids) == whole for t, ids in ((spelled_a, ids_a), (spelled_b, ids_b)))
        if not text or not spells:
            links[place], groups[place], sizes[place] = [], [], (0, 0)
            continue
        sizes[place] = len(ids_a), len(ids_b)
        links[place] = [(x, y) for x, s, e in side_a for y, t, f in side_b if s < f and t < e]
        borders = sorted({e for _, _, e in side_a} & {e for _, _, e in side_b})
        start, found = 0, []
        for border in borders:
            inside = [",".join(str(i) for i, s, e in side if start <= s and e <= border) for side in (side_a, side_b)]
            found.append("|".join(inside))
            start = border
        groups[place] = found
    counts = Counter(pair for found in links.values() for pair in set(found))
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return [
        (
            row[0],
            *sizes[place],
            len(groups[place]),
            len(links[place]),
            sum(counts[pair] == highest[pair[0]] for pair in links[place]),
            sum(counts[pair] for pair in links[place]),
            sha256(";".join(groups[place]).encode()).hexdigest() if groups[place] else "",
        )
        for place, row in enumerate(rows)
    ]


def test_alignment_equals_comparing_all_tokens(spark):
    rows = documents(11, 40)
    odd = ["<|endoftext|> </s> <0x41>", "▁ under", "tab\t\tx  ", "�\x00 nul", "ﬁ ligature é é", "🙂 end\n"]
    rows += [(700 + i, text, "en", None) for i, text in enumerate([*odd, *odd[:2]])]
    found = align_tokenizers(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)


def test_an_empty_table_gives_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).count() == 0
