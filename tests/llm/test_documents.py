"""Operators on documents, on small made-up rows with known answers."""

import os
import random
import zlib

import numpy as np
import pytest

from feedline.llm import decontamination, licenses, packing, simhash, token_counts, toxicity

WORDS = "amber birch cedar delta ember frost grove heath inlet jetty knoll ledge marsh north ocean petal".split()
SCHEMA = "doc_id bigint, text string, lang string, print bigint, id string, rows int"


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(60)) for _ in range(n))


def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 7, "x", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long = prose(1, 30_000)
    return docs(spark, [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, long), (6, long), (6, long), (None, "one"), (9, "Ünï ïdiot 漢字 👍")])


def test_fingerprint_bits_are_majorities():
    import xxhash

    text = "A b  c\nd".encode()
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    expected = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > 2)
    assert simhash.fingerprint(text, 3) % (1 << 64) == expected
    assert simhash.fingerprint(b"only TWO", 3) % (1 << 64) == xxhash.xxh64_intdigest(b"only two", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \x0b ", 3) == 0


@pytest.mark.parametrize("crowded", [2, 64])
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    pick = random.Random(distance)
    values = [pick.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        value = pick.choice(values)
        for _ in range(pick.randrange(1, 4)):
            value ^= 1 << pick.randrange(64)
        values.append(value)
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    from feedline.operators.graph import component_roots

    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "print bigint"), distance)
    found = {r["node"]: r["root"] for r in component_roots(links).collect()}
    roots = {v: v for v in values}
    for _ in values:
        before = dict(roots)
        for a in values:
            for b in values:
                if bin((a ^ b) & (1 << 64) - 1).count("1") <= distance:
                    roots[a] = min(roots[a], roots[b])
        if roots == before:
            break
    assert {v: found.get(v, v) for v in values} == roots


def test_near_duplicates_of_odd_rows(spark, odd):
    found = sorted((r["doc_id"] or 0, r["fingerprint"] == "0" * 16, r["component_id"]) for r in simhash.near_duplicates(odd).collect())
    assert found == [(0, False, 4), (1, True, 1), (2, True, 1), (3, True, 1), (4, False, 4), (5, False, 5), (6, False, 5), (6, False, 5), (9, False, 9)]
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [1, 4, 5, 9]
    twice = docs(spark, [(3, "same"), (3, "same")])
    assert simhash.drop_near_duplicates(twice).count() == 1
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_different_texts_under_one_id_are_judged_apart(spark):
    a, b, c, d = (prose(f"text {i}", 200) for i in range(4))
    rows = docs(spark, [(3, b), (5, a), (5, b), (5, c), (5, c), (None, b), (None, d), (None, d)])
    kept = simhash.drop_near_duplicates(rows).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(3, b), (5, a), (5, c), (0, d)])


def test_license_phrases_and_reworded_notices(spark, odd):
    rows = [
        (1, "Released UNDER the MIT-License. x under the mit license"),
        (2, "This work was licensed under GNU's General Public License, version 3."),
        (3, "the public version of this general work"),
        (4, "mit"),
    ]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs(spark, rows)).collect()}
    assert tuple(found[1])[1:7] == (10, 2, 1, 6, "mit", "mit") and found[1]["score"] == 1.0
    assert found[2]["labels"] == "gpl-3" and found[2]["base_labels"] == "" and 0.8 <= found[2]["score"] < 1
    assert found[3]["labels"] == found[4]["labels"] == "" and found[3]["score"] == 0.0
    everything = licenses.scan_licenses(odd).collect()
    assert len(everything) == 9 and all(r["n_base"] == 0 and r["first_word"] is None for r in everything)


def test_template_blocks_equal_brute_force():
    pick = random.Random(3)
    template = licenses.order_templates({"a b c d e f": "x"}, {b"a": 9, b"b": 8, b"c": 1}, 0.8)[0]
    for _ in range(500):
        words = [pick.choice(b"abcdefzzzz").to_bytes(1, "little") for _ in range(pick.randrange(0, 25))]
        places = {}
        for at, word in enumerate(words):
            places.setdefault(word, []).append(at)
        n = template.longest_block
        most = max((len(set(words[i : i + n]) & set(template.words)) for i in range(len(words))), default=0)
        assert licenses.best_block(places, template) == (most / 6 if most >= template.needed else 0)


def test_toxicity_on_held_out_rows(spark, odd):
    insults = ["grubwort", "snarlhog", "mudlout", "grubling"]  # made-up insults
    pick = random.Random(5)
    rows, labels = [], []
    for i in range(900):
        words, toxic = prose(i, 80).split(), int(i % 4 == 0)
        for _ in range(4 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(insults))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    found = toxicity.score_toxicity(docs(spark, rows), known).collect()
    tested = [r for r in found if r["held_out"]]
    assert {r["doc_id"] for r in tested} == {i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([r["predicted"] == (r["doc_id"] % 4 == 0) for r in tested]) > 0.95
    scores = toxicity.score_toxicity(odd, known).collect()
    assert len(scores) == 9 and all(0 <= r["score"] <= 1 for r in scores)
    assert toxicity.drop_toxic(odd, known.limit(0)).count() == 9


def test_varied_insults_are_found():
    pick = random.Random(7)
    # Made-up insults: far more than any text holds.
    insults = ["".join(pick.choice("bcdfghjklmnpqrstvwxz") + pick.choice("aeiou") for _ in range(4)) for _ in range(400)]
    texts = []
    for i in range(6000):
        words = prose(i, 80).split()
        for _ in range(4 * (i % 4 == 0)):
            words.insert(pick.randrange(len(words)), pick.choice(insults))
        texts.append(" ".join(words))
    model = toxicity.fit_toxicity(texts[:4800], [int(i % 4 == 0) for i in range(4800)])
    judged = model.scores(texts[4800:]) >= 0.5
    assert judged[::4].mean() >= 0.85 and np.delete(judged, np.s_[::4]).mean() < 0.03


def test_toxicity_with_text_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(f"d{i}", "scrub the deck" if i % 2 else "mop the hall") for i in range(60)], "doc_id string, text string")
    known = rows.selectExpr("doc_id", "int(text like 's%') as toxic")
    assert toxicity.score_toxicity(rows, known).count() == 60
    assert toxicity.score_toxicity(rows.limit(0), known).count() == 0


def test_toxicity_sample_has_one_text_for_each_id(spark):
    rows = docs(spark, [(1, "b"), (1, "a"), (2, "c"), (None, "d"), (3, None)] * 50)
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 1), (None, 1)], "doc_id bigint, toxic int")
    held = {i for i in (1, 2, 3) if zlib.crc32(b"%d" % i) % 5 == 0}
    texts, toxic = toxicity.training_sample(rows, labels)
    assert sorted(zip(texts, toxic)) == [pair for i, pair in ((1, ("a", 1)), (2, ("c", 0))) if i not in held]


def test_token_counts_equal_the_best_split(spark, odd):
    scores = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "ab": -2.2, "b": -2.6, "▁ab": -4.9, "bab": -4.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[:-1])[0] + token_counts.UNKNOWN, best(word[:-1])[1] - len(word[-1].encode()))]
        for at in range(len(word)):
            if word[at:] in scores:
                score, tokens = best(word[:at])
                options.append((score + scores[word[at:]], tokens - 1))
        return max(options)

    words = {"▁" + "".join(random.Random(i).choices("abé", k=i % 7)) for i in range(60)}
    assert dict(token_counts.word_token_counts(words, scores)) == {w: -best(w)[1] for w in words}
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = token_counts.count_tokens(odd, model_file).collect()
    assert sorted(r["n_words"] for r in found) == [0, 0, 0, 1, 1, 4, 30_000, 30_000, 30_000]
    assert all((r["n_tokens"] > 0) == (r["n_words"] > 0) for r in found)


def test_packed_pieces_rebuild_every_document(spark, odd):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [(i, prose(i, 7 * i % 900)) for i in range(300)]
    texts += [(300, "One text <|endoftext|> and  <|endoftext|><|endoftext|>\n another <|endoftext"), (301, "<|endoftext|>")]
    corpus = docs(spark, texts).unionByName(odd.where("doc_id = 9")).repartition(3)
    pieces = packing.pack_documents(corpus, os.path.join(folder, "byte_bpe_50k.tiktoken"), open_sequences=4).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in texts if i != 9}
    for doc_id, ids in expected.items():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        for piece in own.itertuples():
            part = np.array(ids[piece.start : piece.start + piece.length], "<u4")
            assert zlib.crc32(part.tobytes()) == piece.ids_crc32 and piece.doc_tokens == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() in {1 << n for n in range(11)}
    assert packing.pack_documents(odd, os.path.join(folder, "byte_bpe_50k.tiktoken")).where("start = 0").count() == 9
    assert packing.pack_documents(odd.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_benchmark_passages_with_edits(spark, odd, monkeypatch):
    monkeypatch.setattr(decontamination, "SLICE", 4000)
    item, other = prose("item", 40), prose("other", 40)
    edited = item.replace("a", "", 3).upper().replace(" ", " -- ")
    rows = [
        (1, f"{prose(1, 900)} {item} {prose(2, 900)}"),
        (2, f"{prose(3, 20)} {edited} {prose(4, 50)}"),
        (3, prose(5, 2000)),
        (4, " ".join(reversed(item.split()))),
        (5, other),
    ]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, other), (9, None), (10, "short")], "item_id int, text string")
    found = decontamination.contaminated_documents(docs(spark, rows), benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 7), (2, 7), (5, 8)]
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK", 100)
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs(spark, rows), benchmark).collect()) == [3, 4]
    assert decontamination.contaminated_documents(odd, benchmark).count() == 0
    assert decontamination.drop_contaminated(odd, benchmark.limit(0)).count() == 9


def test_excerpts_and_short_items_are_found():
    item = "".join(random.Random(8).choices("abcdefghijklmnopqrstuvwxyz", k=437))
    short = ["q7w8e9r0t1y2u3i4o5p6"[:n] for n in range(10, 21)]
    index = decontamination.PassageIndex([(0, item), *enumerate(short, 1)], 10, 100, 0.06)
    excerpts = [item[at : at + 60] for at in range(len(item) - 59)]
    assert all(index.search([f"{prose(1, 9)} {excerpt} {prose(2, 9)}"])[0] for excerpt in excerpts)
    for number, text in enumerate(short, 1):
        assert number in {index.items[owner] for owner in index.search([f"so {text} it is"])[0]}


def test_phrases_common_to_many_items_are_counted_in_parts(monkeypatch):
    phrase = prose("phrase", 12)
    items = [(i, f"{phrase} {prose(f'item {i}', 30)}") for i in range(21)]
    texts = [f"{prose(i, 300)} {phrase} {items[i][1]} {phrase} {prose(-i, 300)}" for i in range(0, 21, 7)]
    index = decontamination.PassageIndex(items, 10, 100, 0.06)
    whole = index.search(texts)
    assert all(any(index.items[owner] == i for owner in found) for i, found in zip(range(0, 21, 7), whole))
    monkeypatch.setattr(decontamination, "SHARED_GRAMS", 2000)
    assert index.search(texts) == whole


def test_banded_distance_equals_full_alignment():
    pick = np.random.default_rng(2)
    for _ in range(100):
        passage = pick.integers(0, 3, 12)
        region = pick.integers(0, 3, 12 + pick.integers(0, 9))
        width = len(region) - 12
        full = np.full((13, len(region) + 1), 99)
        full[0, : width + 1] = 0
        for i in range(1, 13):
            for j in range(i, i + width + 1):
                options = [full[i - 1, j - 1] + (passage[i - 1] != region[j - 1])]
                if j > i:
                    options.append(full[i, j - 1] + 1)
                if j <= i - 1 + width:
                    options.append(full[i - 1, j] + 1)
                full[i, j] = min(options)
        assert decontamination.banded_distance(passage, region) == full[12, 12:].min()
