"""Corpus operators on small tables made up for the tests, against brute force or exact round trips."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from sentencepiece import sentencepiece_model_pb2

from reelsim.llm import language_id, line_dedup, packing, passage_dedup, quality_classifier, quality_rules, simhash, subwords

SCHEMA = "doc_id long, text string, row int, bits string, lines string, spans string, key string, a string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def table(spark, texts, ids=None):
    """Documents with extra columns named like the operators' own."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, 7, "b", "l", "s", "k", "a") for i, t in zip(ids, texts)], SCHEMA)


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def odd_texts():
    return [None, "", " ", "\n\n", "!?", "x", "same text", "same text", "\u00e9t\u00e9 \u65e5\u672c \U0001f600", "long " * 30000]


def brute_fingerprint(text):
    tokens = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(tokens[i:i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_brute_force(spark):
    rng = random.Random(1)
    texts = odd_texts()
    for _ in range(12):
        base = words(rng, 300)
        texts += [" ".join(base[:k] + words(rng, 1) + base[k + 1:]) for k in (3, 50, 200)] + [" ".join(base)]
    want = [brute_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if (want[i] ^ want[j]).bit_count() <= 4:
                component[i] = component[j] = min(component[i], component[j])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(table(spark, texts)).collect()}
    assert got == {i: (f"{want[i]:016x}", component[i]) for i in range(len(texts))}
    assert len(set(component)) < len(texts) - 10
    assert simhash.simhash_groups(table(spark, [])).count() == 0


def test_tiles_link_what_brute_force_links():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    bits = np.concatenate([base ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for k in (0, 2, 4, 5)])
    child, root = simhash.linked_in_tiles(bits, bits, 4)
    parent = np.arange(2 * len(bits))
    simhash._join(parent, child, root)
    got = simhash._root(parent, np.arange(len(parent)))
    want = np.arange(2 * len(bits))
    i, j = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 4)
    simhash._join(want, i, j + len(bits))
    assert (got == simhash._root(want, np.arange(len(want)))).all()


def test_repeated_lines(spark):
    passage = "one\ntwo\nthree\nfour"
    texts = [f"a\n{passage}\nb", f"{passage}\nonly here\n\nlast", "one\ntwo", "x\nx\nx\nx\nx\nx\nx", f"q\n\n{passage}", None, "", passage]
    got = line_dedup.drop_repeated_lines(table(spark, texts))
    assert got.columns == [*table(spark, []).columns, "removed_lines"]
    assert {r.doc_id: (r.text, r.removed_lines) for r in got.collect()} == {
        0: (texts[0], 0), 1: ("only here\n\nlast", 4), 2: ("one\ntwo", 0), 3: ("x\nx\nx", 4), 4: ("q\n", 4), 5: (None, 0), 6: ("", 0), 7: ("", 4)}
    assert line_dedup.drop_repeated_lines(table(spark, [])).count() == 0
    assert line_dedup.drop_repeated_lines(table(spark, [passage, passage], [None, 1])).where("removed_lines > 0").count() == 0


def test_repeated_passages(spark):
    rng = random.Random(3)
    sentence = lambda n=9: " ".join(words(rng, n)).capitalize() + "."
    shared = " ".join(sentence() for _ in range(8))
    long = words(rng, 120)
    near = long[:60] + ["changed"] + long[61:]
    texts = [f"{sentence()} {shared} {sentence()}", f"{sentence()}\n{' '.join(words(rng, 7))} {shared} {sentence()}", " ".join(long), " ".join(near),
             sentence(60), None, "", "short.", "short."]
    got = {r.doc_id: (r.text, r.removed_bytes) for r in passage_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    unchanged = [0, 2, 4, 5, 6, 7, 8]
    assert {i: got[i] for i in unchanged} == {i: (texts[i], 0) for i in unchanged}
    assert got[3][0] == ""
    assert got[1][1] > 0.8 * len(shared) and got[1][0].startswith(texts[1].split("\n")[0]) and got[1][0].endswith(texts[1][-20:])
    assert passage_dedup.drop_repeated_passages(table(spark, [])).count() == 0
    assert passage_dedup.drop_repeated_passages(table(spark, odd_texts())).where("removed_bytes > 0").count() == 0


def test_passages_copied_from_mid_sentence(spark):
    rng = random.Random(17)
    shared, other = words(rng, 70), words(rng, 45)
    texts = [" ".join(words(rng, 90) + shared[20:65] + words(rng, 80)),  # the first place of a part only
             " ".join(words(rng, 150) + shared + words(rng, 120)),
             " ".join(before := words(rng, 130)) + " " + " ".join(shared) + " " + " ".join(after := words(rng, 140)),
             " ".join([*(a := words(rng, 60)), *other, *(b := words(rng, 60)), *other, *(c := words(rng, 60))]),
             "long " * 300, "long " * 200 + "end"]
    got = {r.doc_id: r.text.split() for r in passage_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    assert got[0] == texts[0].split()
    assert got[1] == [w for i, w in enumerate(texts[1].split()) if not 170 <= i < 215]
    assert got[2] == before + after
    assert got[3] == a + other + b + c
    assert (len(got[4]), got[5]) == (300, ["end"])


def test_no_long_passage_is_left_in_two_documents(spark):
    rng = random.Random(19)
    passages = [words(rng, rng.randint(50, 90)) for _ in range(12)]
    phrase = " ".join(words(rng, 20))  # too short to count as a copied passage
    texts = []
    for _ in range(80):
        parts = [words(rng, rng.randint(0, 60)) for _ in range(4)]
        for part in rng.sample(passages, rng.randint(0, 2)):
            parts.insert(rng.randint(0, 4), part[rng.randint(0, 5):])
        texts.append(rng.choice([" ", "\n"]).join(" ".join(p) for p in parts))
    texts += [f"{' '.join(words(rng, 30))} {phrase} {' '.join(words(rng, 30))}" for _ in range(5)]

    def runs(text):
        tokens = text.split()
        return {tuple(tokens[i:i + 40]) for i in range(len(tokens) - 39)}
    got = {r.doc_id: r.text for r in passage_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    met = set()
    for i in sorted(got):
        assert not runs(got[i]) & met
        assert got[i] == texts[i] or runs(texts[i]) & met
        met |= runs(texts[i])
    assert [got[i] for i in range(80, 85)] == texts[80:]


@pytest.mark.parametrize("branches, same, tile", [(40, 0.95, 1024), (250, 0.97, 100)])
def test_variants_far_from_the_first_one_are_linked(spark, monkeypatch, branches, same, tile):
    monkeypatch.setattr(passage_dedup, "TILE_TEXTS", tile)
    rng = random.Random(13)
    first = words(rng, 120)
    texts = [" ".join(first)]
    for _ in range(branches):  # each branch is too far from the first text, but its own two variants are close
        branch = [w if rng.random() < same else "new" + w for w in first]
        texts += [" ".join(branch[:k] + words(rng, 1) + branch[k + 1:]) for k in (20, 90)]
    rng.shuffle(texts)
    shingles = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    component = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]) and component[i] != component[j]:
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    got = passage_dedup.drop_repeated_passages(table(spark, texts)).where("text <> ''").collect()
    assert sorted(r.doc_id for r in got) == sorted(set(component))
    assert 10 < len(got) < len(texts) - 20


def test_banding_finds_pairs_at_the_threshold():
    for bands, rows in ((passage_dedup.BANDS, passage_dedup.BAND_ROWS), (passage_dedup.FINE_BANDS, passage_dedup.FINE_ROWS)):
        assert 1 - (1 - 0.8 ** rows) ** bands > 0.99


def brute_counts(text):
    tokens = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    windows = [tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(tokens), sum(map(len, tokens)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(4)
    texts = [*odd_texts()[:-1], "a b c a b c a b", "a a a a a", "x\n x\nx\n\n\nx", "##&& a|b <c>\x0b$", " ".join(words(rng, 200)), "## ".join(words(rng, 200)),
             *(" ".join(rng.choice("abc") for _ in range(rng.randint(1, 90))) for _ in range(20))]
    got = {r.doc_id: r for r in quality_rules.judge_documents(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r, want = got[i], brute_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert got[13].kept and got[14].rejected_by == "symbols"
    assert quality_rules.judge_documents(table(spark, [])).count() == 0


def test_rejections_name_the_first_rule(spark, monkeypatch):
    rng = random.Random(29)
    texts = [" ".join(words(rng, 80)) + " #! " * 40, " ".join(words(rng, 80)) + " ! " * 40]
    for order in (lambda counted, rules: rules, lambda counted, rules: rules[::-1]):
        monkeypatch.setattr(quality_rules, "order_rules", order)
        assert [(r.kept, r.rejected_by) for r in quality_rules.judge_documents(table(spark, texts)).orderBy("doc_id").collect()] == [
            (False, "symbols"), (False, "exclamations")]


def test_weights_do_not_depend_on_partitions(spark):
    rng = random.Random(31)
    documents = table(spark, [" ".join(words(rng, 30)) for _ in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    one, other = (quality_classifier.train_quality(documents.repartition(n), labels.repartition(n)) for n in (1, 7))
    assert one.any() and (one == other).all()


def test_long_words_are_not_remembered():
    model = subwords.Transducer(f"{TOKENIZERS}/piece_bpe_32k.model")
    for i in range(50):
        model.encode("".join(chr(0x4E00 + (i * 7 + k * k) % 5000) for k in range(300)))
    model.encode("a few words")
    assert {"\u2581a", "\u2581few", "\u2581words"} <= set(model.words)
    assert max(map(len, model.words)) <= 12 and len(model.words) < 5100


def changed_model(tmp_path, change):
    """The BPE model with other settings, made up for the test."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as file:
        model.ParseFromString(file.read())
    change(model)
    (tmp_path / "changed.model").write_bytes(model.SerializeToString())
    return str(tmp_path / "changed.model")


def unigram(model):
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    rng = random.Random(9)
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randint(40, 120) / 8  # sums of these are exact, so that ties are real ones


def folding(model):
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
    model.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True


@pytest.mark.parametrize("changes", [[unigram], [folding], [unigram, folding]])
def test_other_models_match_the_library(tmp_path, changes):
    path = changed_model(tmp_path, lambda model: [change(model) for change in changes])
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), subwords.Transducer(path)
    rng = random.Random(8)
    letters = "aabcdeinorst   \t\nAB\u00c9\u00e9e\u0301\u3000\u00a0\uff21\ufb01\u2460\u65e5\u30ab\u3099\u00df\u200b\U0001f600.,1"
    texts = [t or "" for t in odd_texts()[:-1]] + ["".join(rng.choice(letters) for _ in range(60)) for _ in range(500)]
    for text in texts:
        ids = np.frombuffer(model.encode(text), "<i4").tolist()
        assert ids == library.encode(text), text
        assert model.decode(ids) == library.decode(ids)


def test_models_with_banned_pieces_are_refused(tmp_path):
    with pytest.raises(ValueError, match="plain pieces"):
        subwords.Transducer(changed_model(tmp_path, lambda model: setattr(model.pieces[-1], "type", model.pieces[-1].UNUSED)))


def test_subwords_match_the_library(spark):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    rng = random.Random(5)
    texts = [*odd_texts(), "  two  spaces ", "<s> tab\tend\n", *("".join(rng.choice("aabcdeinot  \nA\u00e9.1\u65e5") for _ in range(40)) for _ in range(300))]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = subwords.encode_texts(table(spark, texts), path)
    for r in subwords.decode_ids(encoded, path).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "")
        assert r.text == (texts[r.doc_id] or "")


def test_language_id_on_held_out_texts(spark):
    rng = random.Random(6)
    letters = {"xx": "abcdeo", "yy": "mnopqe", "zz": "\u00e9\u00e8tuve"}  # three made-up languages
    rows = [(i, lang, " ".join(words(rng, 40, letters[lang]))) for i, lang in enumerate([*letters] * 30)]
    learned = spark.createDataFrame([*rows[:45], (1000, None, "abc"), (1001, "xx", None)], "doc_id long, lang string, text string")
    trees = language_id.learn_languages(learned)
    asked = spark.createDataFrame([(i, t) for i, _, t in rows[45:]] + [(500, None), (501, "12 !?"), (502, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.predict_languages(asked, trees).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, lang, _ in rows[45:])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (500, 501, 502))
    none = language_id.predict_languages(asked, language_id.learn_languages(learned.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_code_lengths_are_those_of_a_distribution():
    counts = [("xx", b"", 97, 3), ("xx", b"", 98, 2), ("xx", b"a", 98, 2), ("xx", b"b", 97, 1)]
    trees = language_id.build_trees(counts, ["xx"], 1)
    for context in (b"", b"a", b"b"):
        texts = [context + bytes([b]) for b in range(256)]
        raw, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        before = trees.code_lengths(np.frombuffer(context, np.uint8), np.array([0, len(context)])) if context else 0
        assert np.exp2(before - trees.code_lengths(raw, ends)).sum() == pytest.approx(1, abs=1e-5)


def test_quality_classifier_on_held_out_texts(spark):
    rng = random.Random(7)
    good = lambda: " ".join(words(rng, 60))
    junk = lambda: rng.choice([lambda: "### ".join(words(rng, 60)), lambda: " ".join(words(rng, 1) * 60)])()
    texts = [good() if i % 3 else junk() for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(999, 1), (5000, None)], "doc_id long, quality int")
    documents = table(spark, [*texts, None, ""])
    weights = quality_classifier.train_quality(documents, labels)
    got = {r.doc_id: r.score for r in quality_classifier.score_quality(documents, weights).collect()}
    assert sum((got[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)) >= 97
    assert got[300] == got[301]
    kept = quality_classifier.keep_quality(documents, weights, 0.5)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s >= 0.5}
    assert not quality_classifier.train_quality(documents, labels.limit(0)).any()


def test_pieces_hold_the_tokenizer_ids(spark):
    library = tokenizers.Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    texts = [*odd_texts(), "it's  two\n\n spaces <|endoftext|> x", " a b ", "x" + " " * 2000000 + "y"]
    pieces = packing.token_pieces(table(spark, texts), f"{TOKENIZERS}/byte_bpe_50k.tiktoken", capacity=64)
    found = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(ids) and (r.length == 64 or r.piece == 0)
        found[r.doc_id] += ids
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_packing_places_every_piece_once(spark):
    rng = random.Random(8)
    for capacity, n in ((10, 400), (64, 700), (10, 0)):
        rows = [(i % 90, rng.randint(1, capacity), "x") for i in range(n)]
        got = packing.pack_pieces(spark.createDataFrame(rows, "doc_id long, length long, offset string"), capacity).collect()
        assert sorted((r.doc_id, r.length) for r in got) == sorted(r[:2] for r in rows)
        sequences = {}
        for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == sequences.get(r.sequence_id, 0)
            sequences[r.sequence_id] = r.offset + r.length
        assert all(total <= capacity for total in sequences.values())
        assert len(sequences) <= 1 + 1.05 * sum(r[1] for r in rows) / capacity


def test_packing_plan_is_optimal_on_small_cases():
    rng = random.Random(9)
    for _ in range(60):
        sizes = sorted((rng.randint(2, 10) for _ in range(rng.randint(0, 7))), reverse=True)
        plan = packing.plan_sequences({s: sizes.count(s) for s in sizes}, 10)
        assert sorted((w for lengths, n in plan for _ in range(n) for w in lengths), reverse=True) == sizes

        def fewest(left, bins):
            return len(bins) if not left else min([fewest(left[1:], bins[:i] + (b + left[0],) + bins[i + 1:]) for i, b in enumerate(bins) if b + left[0] <= 10]
                                                  + [fewest(left[1:], (*bins, left[0]))])
        assert sum(n for _, n in plan) <= fewest(sizes, ()) + 1
