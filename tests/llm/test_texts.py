"""Text operators against brute force on small made-up documents."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from warden.llm import language_id, line_dedup, ngram_join, secrets, sequence_packing, source_mix

DOCS = "doc_id long, text string, source string, row string"
WORDS = "the quick brown fox jumps over a lazy dog while seven old sailors watch from their wooden boat".split()


def _text(seed: int, words: int) -> list[str]:
    random = np.random.default_rng(seed)
    return [WORDS[i] + str(random.integers(50)) for i in random.integers(len(WORDS), size=words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near copies, exact copies, shared lines, odd and empty texts, and clashing columns."""
    base = _text(1, 60)
    rows = [(i, " ".join([*base[:i], f"edit{i}", *base[i + 1 :]])) for i in range(8)]
    rows += [(10, " ".join(base)), (11, " ".join(base).upper()), (12, " ".join(_text(2, 40)))]
    shared = "This line is found in many documents."
    rows += [(20 + i, f"{shared}\nown line number {i} of this text\n  {shared.upper()}\t\nend") for i in range(4)]
    rows += [(30, None), (31, ""), (32, " \n\t"), (33, "two words"), (34, "Two  Words"), (35, "é" * 25 + "\n" + "É" * 25)]
    rows += [(40, " ".join(_text(3, 5000))), (None, "no id " * 9)]
    frame = spark.createDataFrame([(i, t, None if i == 12 else f"s{(i or 0) % 3}", "x") for i, t in rows], DOCS)
    return frame, dict(rows)


def _shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_jaccard_groups_equal_all_pairs(docs):
    frame, texts = docs
    sets = {i: _shingles(t) for i, t in texts.items() if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.jaccard_groups(frame).collect()}
    assert got.pop(None) == (len(_shingles(texts[None])), None)
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert group[11] == group[10] == 0 and group[34] == 33


def test_products_of_several_blocks_lose_no_link(docs, monkeypatch):
    frame, _ = docs
    whole = sorted(ngram_join.jaccard_groups(frame.where("doc_id < 20")).collect())
    monkeypatch.setattr(ngram_join, "ROW_BLOCK_DOCS", 2)
    monkeypatch.setattr(ngram_join, "COLUMN_BLOCK_NGRAMS", 50)
    assert sorted(ngram_join.jaccard_groups(frame.where("doc_id < 20")).collect()) == whole


def test_repeated_lines_go_but_for_the_last_document(docs):
    frame, texts = docs
    held = defaultdict(set)

    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if i is not None:
                held[key(line)].add(i)
    kept = line_dedup.drop_repeated_lines(frame)
    assert kept.columns == [*frame.columns, "n_lines", "n_dropped"]
    for row in kept.collect():
        lines = (texts[row.doc_id] or "").split("\n")
        stay = [x for x in lines if row.doc_id is None or len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == row.doc_id]
        assert (row.text or "", row.n_lines, row.n_dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay))


def test_packing_is_an_exact_round_trip(docs):
    frame, texts = docs
    packed = sequence_packing.packed_documents(frame, capacity=64).collect()
    whole, bins = defaultdict(bytes), defaultdict(list)
    for row in sorted(packed, key=lambda r: (r.doc_id or -1, r.piece)):
        assert row.start * 4 == len(whole[row.doc_id])
        whole[row.doc_id] += bytes(row.ids)
        bins[row.sequence_id].append((row.offset, row.length))
    assert set(whole) == set(texts) and all(x.endswith(b"\0\0\0\0") for x in whole.values())
    assert whole[30] == whole[31] == b"\0\0\0\0"
    for spans in bins.values():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)]).tolist()]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 64
    in_one_task = max(sequence_packing.best_fit([r.length for r in packed], 64)) + 1
    assert len(bins) <= 1.01 * in_one_task  # what a first round has put together stays together


@pytest.mark.parametrize(("least", "most"), [(1, 64), (20, 45), (30, 64)])
def test_no_two_sequences_fit_together(spark, monkeypatch, least, most):
    monkeypatch.setattr(sequence_packing, "PIECES_PER_TASK", 90)
    monkeypatch.setattr(sequence_packing, "BINS_PER_TASK", 20)
    length = F.pmod(F.xxhash64("id"), F.lit(most - least + 1)) + least
    packed = sequence_packing.pack(spark.range(3000).select("id", length.alias("length")), capacity=64, slack=0)
    assert packed.select("id").distinct().count() == packed.count() == 3000
    used = sorted(r[1] for r in packed.groupBy("sequence_id").agg(F.sum("length")).collect())
    assert used[0] + used[1] > 64 >= used[-1]


def test_token_ids_are_those_of_the_tokenizer(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    frame, texts = docs
    got = defaultdict(bytes)
    for row in sorted(sequence_packing.token_pieces(frame).collect(), key=lambda r: (r.doc_id or -1, r.piece)):
        got[row.doc_id] += bytes(row.ids)
    for doc_id, text in texts.items():
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[doc_id], "<u4").tolist() == [*ids, 0]


def test_best_fit_fills_the_fullest_bin():
    assert sequence_packing.best_fit([6, 5, 4, 5, 4], 10) == [0, 1, 0, 1, 2]
    with pytest.raises(ValueError):
        sequence_packing.best_fit([11], 10)


def test_mixing_reaches_the_target_shares(spark):
    # Made-up sources, one of which holds most rows.
    rows = [(i, "abcd" * 5, None if i % 10 == 0 else "small" if i % 10 == 1 else "large", "x") for i in range(6000)]
    frame = spark.createDataFrame(rows, DOCS)
    mixed = source_mix.mix_sources(frame, {"large": 1, "small": 1, None: 2}).cache()
    counts = Counter(r.source for r in mixed.collect())
    for source, share in (("large", 0.25), ("small", 0.25), (None, 0.5)):
        assert abs(counts[source] / 6000 - share) < 0.05
    again = source_mix.mix_sources(frame.orderBy(F.desc("doc_id")), {"large": 1, "small": 1, None: 2})
    assert mixed.columns == [*frame.columns, "copy"]
    assert sorted((r.doc_id, r["copy"]) for r in again.collect()) == sorted((r.doc_id, r["copy"]) for r in mixed.collect())


def test_secret_spans(spark):
    # Made-up credentials.
    known = 'é password = "abc.def1" secret: token: abcdefgh AKIA' + "Q7" * 8 + " " + "0a" * 12
    key = "q7RzV0mXk2LwYt9BdHs4NfJ8cPaG5uEe"
    rows = [(1, known, None, None), (2, f"key {key} and internationalisation_of_strings", None, None), (3, None, None, None)]
    found = {r.doc_id: (r.base, r.random) for r in secrets.find_secrets(spark.createDataFrame(rows, DOCS)).select(
        "doc_id", secrets.span_text(F.col("base")).alias("base"), secrets.span_text(F.col("random")).alias("random")).collect()}
    assert found == {1: ("assign:2:22,access:48:68,hex:69:93", ""), 2: ("", f"random:4:{4 + len(key)}"), 3: ("", "")}


def test_random_keys_among_identifiers(spark):
    # Made-up keys, one in five texts, and an identifier or a path in every text.
    rng = np.random.default_rng(0)
    names = ("get user account by name list open file path local system value count index order item report total price update "
             "node read write stream buffer config default handler event queue table").split()
    signs = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    texts, keys = {}, set()
    for i in range(1500):
        words = rng.choice(names, 60).tolist()
        some = rng.choice(names, int(rng.integers(4, 7))).tolist()
        words[30] = ["".join(w.title() for w in some), "_".join(some), "/".join(some)][i % 3]
        if i % 5 == 0:
            words[10] = "".join(rng.choice(signs, int(rng.choice([24, 32, 40]))))
            keys.add(words[10])
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    reported = [texts[r.doc_id][s.start : s.end] for r in secrets.find_secrets(docs).collect() for s in r.random]
    assert len(keys & set(reported)) > 0.85 * len(keys)
    assert sum(x not in keys for x in reported) < 0.1 * len(reported)


def test_spans_of_many_matches(spark):
    text = "".join(f"{'é' * (i % 7)} token=made_up{i}" for i in range(1500))
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.start, s.end) for s in found.base] == [m.span() for m in re.finditer(r"token=\w+?(?=é| |$)", text)]


def test_languages_from_text_and_other_evidence(spark):
    english, german = "the cat and the dog sat on the mat with them ", "der hund und die katze sitzen auf der matte mit ihnen "
    texts = spark.createDataFrame([(english * 3, "en"), (german * 3, "DE-de")] * 5, "text string, declared string")
    model = language_id.learn_languages(texts)
    assert model.languages == ("de", "en")
    records = [(1, english, "de", "a.example.de"), (2, german, None, None), (3, "", "de", "a.example.de"),
               (4, "съешь же ещё этих мягких французских булок " * 3, None, None), (5, None, "en", "b.example.com")]
    records = spark.createDataFrame(records, "id long, text string, declared string, host string")
    found = {r.id: r.language for r in language_id.identify_languages(records, model).collect()}
    assert found == {1: "en", 2: "de", 3: "de", 4: "und", 5: "en"}


def test_rare_languages_are_kept(spark):
    # Made-up documents: one in 3000 is Russian, two are English but declare Irish.
    english, russian = "the cat and the dog sat on the mat with them ", "съешь же ещё этих мягких французских булок "
    rows = [(i, english * 3, "en", "s") for i in range(3000)] + [(3000, russian * 3, "ru", "s")]
    rows += [(i, english * 3, "ga", "s") for i in (3001, 3002)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == set(range(3003))
    texts = docs.select("text", F.col("lang").alias("declared"))
    records = [(1, russian, None, None), (2, english, None, None), (3, "ქართული ენა არის ძველი ენა " * 3, "ka", None)]
    records = spark.createDataFrame(records, "id long, text string, declared string, host string")
    for most, first in ((1000, "ru"), (1, "und")):
        found = language_id.identify_languages(records, language_id.learn_languages(texts, most))
        assert {r.id: r.language for r in found.collect()} == {1: first, 2: "en", 3: "ka"}


def test_empty_tables(docs):
    none = docs[0].limit(0)
    for result in (ngram_join.jaccard_groups(none), line_dedup.drop_repeated_lines(none), source_mix.mix_sources(none),
                   sequence_packing.packed_documents(none), secrets.find_secrets(none)):
        assert result.count() == 0


def test_no_declared_language_to_learn_from(docs):
    records = docs[0].select(F.col("doc_id").alias("id"), "text", F.lit(None).cast("string").alias("declared"), F.col("source").alias("host"))
    model = language_id.learn_languages(records)
    assert model.languages == ()
    found = language_id.identify_languages(records, model).collect()
    assert len(found) == records.count() and {r.language for r in found} == {"und"}
