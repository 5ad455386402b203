import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from logweave.llm.alignment import align

FOLDER = os.environ["TOKENIZER_DIR"]


def _tokens(text, byte_level, letters, pieces):
    """(id, first byte, end) of both sides, one token after the other; nothing where the bytes are not given back."""
    sides = [[(i, bytes(letters[c] for c in byte_level.id_to_token(i)))
              for i in byte_level.encode(" " + text, add_special_tokens=False).ids],
             [(i, bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]] if text else [[], []]
    if any(b"".join(p for _, p in side) != (" " + text).encode() for side in sides):
        return [], []
    placed = []
    for side in sides:
        at, out = 0, []
        for i, piece in side:
            out.append((i, at, at + len(piece)))
            at += len(piece)
        placed.append(out)
    return placed


def _expected(rows):
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    sides = [_tokens(text or "", byte_level, letters, pieces) for _, text in rows]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in sides]
    held = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    out = []
    for (doc_id, _), (a, b), found in zip(rows, sides, links):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if s < e <= end) for side in (a, b)) for s, end in zip([0, *ends], ends)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((doc_id, len(a), len(b), len(ends), len(found), sum(held[p] == most[p[0]] for p in found), sum(held[p] for p in found), digest))
    return out, {(*p, n, sum(f.count(p) for f in links), n == most[p[0]]) for p, n in held.items()}


def _key(row):
    return tuple((x is not None, x) for x in row)


def test_links_match_comparison_of_all_tokens(spark):
    texts = ["The unbelievable antidisestablishmentarianism of it all", "the the the the the the the the cat", "", None, " ", "  two  blanks ",
             "tabs\tand\r\nline ends\n\n", "Grüße aus Köln 漢字 \U0001F600\U0001F469‍\U0001F52C", "a ▁ mark", "<|endoftext|> and </s> <0x0A>", "\x00\x01",
             "1234567890 3.14", "the cat", "the cat", "ﬁne é   nbsp", "don't WON'T it's"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "the cat"), (None, "cats")]
    expected, pairs = _expected(rows)
    found = align(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((tuple(r) for r in found.docs.collect()), key=_key) == sorted(expected, key=_key)
    assert {tuple(r) for r in found.pairs.select("a", "b", "docs", "links", "best").collect()} == pairs


def test_blocks_that_end_early_change_nothing(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    whole = align(docs).docs.collect()
    few = align(docs.repartition(40)).docs.collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, few))
    assert sum(r.count_sum > 0 for r in whole) > 100


def test_odd_rows(odd_docs, no_docs):
    found = align(odd_docs).docs.collect()
    assert len(found) == odd_docs.count()
    assert all(r.n_links == r.n_groups == r.count_sum == 0 and r.groups_sha256 == "" for r in found if r.doc_id in (2, 3))
    assert align(no_docs).docs.count() == align(no_docs).pairs.count() == 0
