"""Aligned tokens against the tokenizers' own output, range by range. The texts are made up."""

import os
import random
from collections import Counter

from gavel.llm import alignment as a

TEXTS = [
    None, "", " ", "a", "The quick  brown fox.\n\nIt's über naïve", "日本語のテキスト and 漢字", "a▁b", "x <|endoftext|> y </s> <0x41>",
    "tab\tand\r\nline end ", "\n", "é \U0001F469‍\U0001F4BB!!! 1234567890", "  leading and trailing  ", "\0 zero",
]


def spans(ids, pieces):
    at, found = 0, []
    for i in ids:
        found.append((at, at + len(pieces[i]), i))
        at += len(pieces[i])
    return found


def expected(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, pre_tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    assert set(letters) == set(pre_tokenizers.ByteLevel.alphabet())
    a_bytes = {i: bytes(letters[c] for c in t) for t, i in left.get_vocab().items() if not t.startswith("<|")}
    right = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    b_bytes = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()
               for i in range(right.get_piece_size())]
    rows, counts = [], Counter()
    for text in texts:
        one = spans(left.encode(" " + text, add_special_tokens=False).ids, a_bytes) if text else []
        two = spans(right.encode(text), b_bytes) if text else []
        if text and not b"".join(a_bytes[i] for *_, i in one) == b"".join(b_bytes[i] for *_, i in two) == (" " + text).encode():
            one = two = []
        links = [(x[2], y[2]) for x in one for y in two if x[0] < y[1] and y[0] < x[1]]
        counts.update(links)
        ends = sorted({e for _, e, _ in one} & {e for _, e, _ in two})
        groups = [",".join(str(i) for s, e, i in one if low <= s < high) + "|" + ",".join(str(i) for s, e, i in two if low <= s < high)
                  for low, high in zip([0, *ends], ends)]
        rows.append((len(one), len(two), len(groups), links, ";".join(groups)))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(na, nb, ng, len(links), text, sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
            for na, nb, ng, links, text in rows]


def test_equals_overlap_of_all_ranges(spark, monkeypatch):
    rng = random.Random(6)
    texts = TEXTS + ["".join(rng.choice("abc théoß.,\n 12中") for _ in range(rng.randrange(200))) for _ in range(40)]
    texts += [" ".join(rng.choice(["tokens", "overlap", "Größe", "alignment", "of"]) for _ in range(60)) for _ in range(10)]
    wanted = [(i, *row) for i, row in enumerate(expected(texts))]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    for frequent, size in ((300_000, 500_000), (40, 300)):  # all pairs known to the tasks; most of them joined
        monkeypatch.setattr(a, "FREQUENT", frequent)
        monkeypatch.setattr(a, "SLICE", size)
        assert sorted(map(tuple, a.align(documents).collect())) == wanted


def test_repeated_and_missing_rows(spark):
    documents = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, None)], "doc_id long, text string")
    found = a.align(documents).collect()
    assert len(found) == 3 and [r["count_sum"] > 0 for r in found].count(True) == 2
    assert a.align(documents.limit(0)).count() == 0


def test_each_text_is_encoded_once(spark, monkeypatch, tmp_path):
    ids, log = a.PieceVocabulary.ids, str(tmp_path / "encoded")

    def logged(self, texts):
        with open(log, "a") as lines:
            lines.writelines(t + "\n" for t in texts)
        return ids(self, texts)

    monkeypatch.setattr(a.PieceVocabulary, "ids", logged)
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    assert a.align(documents).count() == 20
    with open(log) as lines:
        assert sorted(lines) == sorted(f"text {i}\n" for i in range(20))
