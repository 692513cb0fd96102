"""The corpus operators against plain statements of their rules.

All texts, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pelage.llm import archives, decontamination, packing, personal, quality, repeats, scoring, sharding, similarity, toxicity

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, node string, size int"


def table(spark, texts):
    """Texts as a table with columns that clash with names the operators use."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(3)


ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "One"), (904, "É à"), (905, "word " * 3000)]


@pytest.mark.parametrize("total", [1, 2, 3, 5, 17, 1000, 4097])
def test_permutation_and_its_inverse(total):
    rows = np.arange(total)
    places = sharding.permute(rows, total, 3)
    assert sorted(places) == list(rows)
    assert (sharding.row_at(places % 8, places // 8, total, 8, 3) == rows).all()


def test_shards_are_equal_whatever_the_partitions(spark):
    from pyspark.sql import functions as F

    docs = table(spark, [*ODD, *((i, f"t{i % 7}") for i in range(50)), (None, "a"), (None, "a")])
    found = [sorted(map(str, sharding.shuffle_into_shards(d.select("doc_id", "text"), [F.col("doc_id"), F.col("text")]).collect()))
             for d in (docs, docs.repartition(7))]
    assert found[0] == found[1] and len(found[0]) == 58
    counts = Counter(re.search(r"shard=(\d)", r)[1] for r in found[0])
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sharding.shuffle_into_shards(docs.where("false"), [F.col("doc_id")]).count() == 0


def linked_groups(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a & b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return sorted((i, len(s), find(i)) for i, s in sets.items())


def edited_texts(count, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.randint(3, 60))] for _ in range(12)]
    for i in range(count):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
            k = rng.randrange(len(words))
            words[k:k + rng.randint(0, 1)] = [rng.choice(vocabulary)] * rng.randint(0, 1)
            words = words or ["w0"]
        yield i, " ".join(words + (bases[0][:20] if rng.random() < 0.3 else []))


def test_shards_keep_columns_named_like_working_ones(spark):
    from pyspark.sql import functions as F

    names = ["place", "partition", "before", "position", "part"]
    rows = [(i, *(f"{name}{i}" for name in names)) for i in range(40)]
    placed = sharding.shuffle_into_shards(spark.createDataFrame(rows, ["doc_id", *names]), [F.col("doc_id")], shards=3)
    assert placed.columns == ["doc_id", *names, "row_number", "shard", "slot"]
    got = placed.orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in got] == rows
    assert sorted((r["slot"], r["shard"]) for r in got) == [(k // 3, k % 3) for k in range(40)]


def test_near_duplicate_groups_equal_all_pairs(spark):
    rows = [*edited_texts(400, 5), *ODD, (906, "one")]
    found = similarity.similar_groups(table(spark, rows)).collect()
    assert sorted(map(tuple, found)) == linked_groups(rows)


def test_lists_of_compared_texts_are_not_searched_again(spark, monkeypatch):
    # Thirty couples of texts that share many shingles, but too few for a link.
    rows = []
    for i in range(30):
        words = [f"w{i}x{k}" for k in range(200)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:160], *(f"v{i}x{k}" for k in range(40))]))]
    sizes, stored = [], similarity.stored

    def counted(df, name):
        out = stored(df, name)
        if "place" in out.columns:
            sizes.append(out.count())
        return out

    monkeypatch.setattr(similarity, "stored", counted)
    found = similarity.similar_groups(table(spark, rows)).collect()
    assert sorted(map(tuple, found)) == linked_groups(rows) == [(i, 196, i) for i in range(60)]
    assert sizes[0] > 0 and sum(sizes) == 2 * sizes[0]


def test_crowded_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PARTNERS", (1, None))
    rows = [*edited_texts(300, 8), *ODD]
    found = similarity.similar_groups(table(spark, rows)).collect()
    assert sorted(map(tuple, found)) == linked_groups(rows)


def test_long_lists_are_joined_in_slices_without_losing_pairs(spark):
    n = 5 * similarity.SLICE
    entries = spark.range(n).selectExpr("7L as shingle", "id - 9 as node", "4 as size", "0 as place", "6 as block")
    known = spark.createDataFrame([], "a long, b long, size_a long, size_b long, both long, pattern array<long>")
    lists = similarity.contested(entries, known, spark.createDataFrame([], "node long, root long"))
    assert [r["slices"] for r in lists.select("slices").distinct().collect()] == [5]
    found = similarity.undecided(lists, known, None).collect()
    assert {(r["a"], r["b"]) for r in found} == {(a, b) for b in range(-9, n - 9) for a in range(-9, b)}
    assert {r["met"] for r in found} == {1}


def test_one_of_each_group_stays_with_its_columns(spark):
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (3, None), (4, ""), (5, "x")]
    kept = similarity.one_of_each_group(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "node", "size"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5]


def without_repeats(rows):
    first, texts = {}, {}
    for i, text in sorted(rows):
        texts[i] = words = re.findall(WORD, text or "")
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    for i, words in texts.items():
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for j in range(50)}
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def test_repeated_passages_equal_all_windows(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(50)]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (49, 50, 51, 60, 120, 300)] + [["a"] * 130, ["a", "b"] * 40]
    rows = [*ODD]
    for i in range(200):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(passages)[rng.choice([0, 0, 3, 11]):] + [rng.choice(vocabulary) for _ in range(rng.choice([0, 1, 30]))]
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = "X"
        rows.append((i, " ".join(words)))
    assert sorted(map(tuple, repeats.without_repeats(table(spark, rows)).collect())) == sorted(without_repeats(rows))


def test_scores_add_up_and_prefer_seen_order(spark):
    rows = [*ODD, *((i, "the cat sat on the mat") for i in range(40)), (50, "mat the on sat cat the"), (51, "unseen words")]
    docs = table(spark, rows)
    found = {r["doc_id"]: r for r in scoring.scored(docs, "text", ["doc_id"], docs.where("doc_id < 40")).collect()}
    counts = Counter(w for i, t in rows if i < 40 for w in [*t.split(), None])
    total = sum(counts.values())
    for i, text in rows:
        tokens = [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
        expected = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert row["base_score"] == pytest.approx(expected)
    assert found[0]["score"] > found[50]["score"] > found[51]["score"] * 10


def test_scores_use_every_count_when_the_shared_filter_is_full(spark, monkeypatch):
    monkeypatch.setattr(scoring, "PAIR_ENTRIES", 50)
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{rng.randrange(60)}" for _ in range(60))) for i in range(80)]
    docs = table(spark, [*ODD, *rows])
    found = {r["doc_id"]: r["score"] for r in scoring.scored(docs, "text", ["doc_id"], docs.where("doc_id < 60")).collect()}
    texts = {i: [None, *t.split(), None] for i, t in rows}
    words = Counter(w for i in range(60) for w in texts[i][1:])
    pairs = Counter(p for i in range(60) for p in zip(texts[i], texts[i][1:]))
    total = sum(words.values()) + len(words) + 1

    def about(count, counts):
        """The mean of all counts with as many binary digits."""
        same = [c for c in counts.values() if c.bit_length() == count.bit_length()]
        return sum(same) / len(same) if count else 0

    errors = []
    for i, tokens in texts.items():
        expected = sum(np.log10((about(pairs[a, b], pairs) + 2000 * (about(words[b], words) + 1) / total) / (words[a] + 2000)) for a, b in zip(tokens, tokens[1:]))
        errors.append(abs(found[i] - expected))
    # A filter may take an unseen pair for one seen once, in about one of a hundred cases.
    assert np.median(errors) < 1e-6 and max(errors) < 2


def test_probabilities_after_a_word_add_up(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join(vocabulary[int(200 * rng.random() ** 3)] for _ in range(100))) for i in range(300)]
    model, _ = scoring.train(table(spark, rows), "text", 4)
    words, _ = scoring.tokens_of(pa.array([" ".join(vocabulary)]))
    tokens, _ = scoring.tokens_of(pa.array([t for _, t in rows]))
    pairs = Counter(zip(tokens[:-1].tolist(), tokens[1:].tolist()))
    for before in (words[0], words[1], words[20], words[100]):
        found = 0.0
        for word in [*words, np.uint64(12345)]:
            logs, asked, _, level = model.score(np.array([before, word]))
            found += 10 ** logs[1]
            if 1 in asked:
                # The filter blocks know the pair; here it is counted.
                found += 10 ** logs[1] * (pairs[int(before), int(word)] + model.single(model.word_means[level[-1]]) - 1)
        assert found == pytest.approx(1, abs=0.05)


def test_short_items_are_found_word_for_word(spark):
    docs = table(spark, [*ODD, (1, "so Paris, is large today"), (2, "so paris is small"), (3, "large is paris")])
    benchmark = spark.createDataFrame([(1, "Paris is large"), (2, "one two"), (3, "so paris is very large")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["similarity"], r["first_word"], r["n_words"]) for r in found] == [(1, 1, 1.0, 1, 3)]


def test_filter_never_forgets_and_rarely_invents():
    table = np.zeros(scoring.FILTER, np.uint64)
    known = scoring.mix(np.arange(1, 100_001, dtype=np.uint64))
    for level in (1, 2, 3):
        at, bits = scoring.places(known, level)
        np.bitwise_or.at(table, at, bits)
    assert (scoring.looked_up(table, known) >= 5.5).all()
    assert (scoring.looked_up(table, scoring.mix(np.arange(200_000, 300_000, dtype=np.uint64))) > 0).mean() < 0.01


def test_leaks_are_found_after_edits(spark):
    rng = random.Random(8)
    words = [f"v{i}" for i in range(2000)]
    item = [rng.choice(words) for _ in range(30)]
    edited = [w if k % 6 else rng.choice(words) for k, w in enumerate(item)]
    around = [rng.choice(words) for _ in range(200)]
    rows = [*ODD, (1, " ".join(around + item + around)), (2, " ".join(around + edited)), (3, " ".join(around)), (4, " ".join(item[:8] + around))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "v1 v2")], "item_id long, text string")
    docs = table(spark, rows)
    found = {r["doc_id"]: r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {1, 2} and found[1]["similarity"] == 1 and (found[1]["first_word"], found[1]["n_words"]) == (200, 30)
    kept = decontamination.without_leaks(docs, benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 900, 901, 902, 903, 904, 905]
    assert decontamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_an_edited_passage_is_found_in_each_of_many_documents(spark):
    rng = random.Random(9)
    item = [f"w{i}" for i in range(30)]
    edited = [w if k % 5 != 4 else f"x{k}" for k, w in enumerate(item)]
    around = [[f"a{rng.randrange(5000)}" for _ in range(40)] for _ in range(31)]
    docs = table(spark, [*((i, " ".join(around[i] + edited)) for i in range(30)), (30, " ".join(around[30] + item))])
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.find_leaks(docs.where("doc_id < 30"), benchmark).collect()) == list(range(30))
    assert decontamination.without_leaks(docs, benchmark).count() == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_patterns_equal_their_plain_form():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "1", ".", "5", "42", "255", "+", "-", " ", "(", "_", "é", "4111111111111111", "300", "0"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        expected = [(0, *m.span()) for m in EMAIL.finditer(text)]
        expected += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]
        assert [s for s in personal.patterns(text) if s[0] < 2] == expected


def test_repeated_number_is_found_without_its_pattern(spark):
    known = [(i, f"Call +1 (82{i % 10}) 555-11{i:02d} or write k{i}@mail.example, see chapter {i} of 1999") for i in range(80)]
    text = "Call +1 (822) 555-1197 today. Later, when nobody answers there: 1 (822) 555-1197 again."
    docs = table(spark, [*known, *ODD, (99, text)])
    spans = personal.train(docs).find([text, None, ""])
    found = [(kind, text[a:b]) for kind, a, b in spans[0]]
    assert found[0] == (3, "+1 (822) 555-1197") and found[1][0] == 3 and found[1][1].endswith("555-1197") and spans[1:] == [[], []]
    masked = {r["doc_id"]: r["text"] for r in personal.without_personal_data(docs).collect()}
    assert masked[99].count("<PHONE>") == 2 and masked[900] is None and masked[905] == "word " * 3000


def test_packing_is_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([5, 16, 33])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 60))]
        room = []
        for length in sorted(lengths, reverse=True):
            fits = [(r, k) for k, r in enumerate(room) if r >= length]
            if fits:
                room[min(fits)[1]] -= length
            else:
                room.append(capacity - length)
        held: dict[int, list[tuple[int, int]]] = {}
        for length, _, count, first, offset in packing.best_fit(Counter(lengths), capacity):
            for k in range(count):
                held.setdefault(first + k, []).append((offset, length))
        assert sorted(capacity - sum(n for _, n in s) for s in held.values()) == sorted(room)
        assert all(o == sum(n for p, n in s if p < o) for s in held.values() for o, _ in s)


def test_pieces_hold_the_tokenizer_s_ids(spark):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [*ODD, (1, "<|endoftext|> It's 42 %")]
    expected = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        ends = range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)
        expected += [(i, k, max(0, e - 1024), e - max(0, e - 1024), zlib.crc32(ids[max(0, e - 1024):e].tobytes())) for k, e in enumerate(ends)]
    found = packing.pack(table(spark, rows), packing.rank_file()).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)


def test_very_long_blanks_have_the_ids_of_short_ones(spark, monkeypatch):
    vocabulary = packing.rank_file()
    texts = ["a" + " " * 1_100_000 + "b", "end" + "\n" * 1_100_000, "one  \t\t  two \u3000\u3000\u3000 three    ", "    "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def checksums(docs):
        cut = packing.token_pieces(docs, "text", ["doc_id"], vocabulary, 1024)
        return sorted(map(tuple, cut.select("doc_id", "piece", "start", "length", "ids_crc32").collect()))

    whole = checksums(docs)
    assert {k for k, *_ in whole} == {0, 1, 2, 3}
    encoding = packing.encoding_of(open(vocabulary, "rb").read())
    plain = [encoding.encode(t) for t in texts[2:]]
    monkeypatch.setattr(packing, "LONG_BLANK", 2)
    monkeypatch.setattr(packing, "BLANKS", packing.blanks(2))
    assert [packing.token_ids(encoding, t).tolist() for t in texts[2:]] == plain


def test_quality_counts_equal_their_plain_form():
    rng = random.Random(3)
    texts = [None, "", "  ", " \n a\n a\n\n a"] + ["".join(rng.choice(["a", "b", "é ", " ", "\n", "\x85", "#", "ab c d "]) for _ in range(60)) for _ in range(200)]
    for text, counts in zip(texts, np.array(quality.measure(pa.array(texts))).T[:, :5].tolist()):
        words, lines = re.findall(WORD, text or ""), (text or "").split("\n")
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        twice = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        repeated = sum(bool(re.search(WORD, line)) and line in lines[:k] for k, line in enumerate(lines))
        assert counts == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(twice)]


def test_cutoffs_need_enough_good_documents():
    assert not quality.proven(0, 298, 0.01, 0.05) and quality.proven(0, 299, 0.01, 0.05)
    assert not quality.proven(1, 299, 0.01, 0.05) and quality.proven(1, 480, 0.01, 0.05)


def test_terms_match_with_one_edit():
    lexicon = toxicity.Lexicon({"idiot": False, "lowei": True})
    words = ["idiot", "idiots", "id1ot", "idio", "idit", "lowei", "loweixyz", "lowai", "clean", "idiotaaaa", ""]
    assert [lexicon.match(w) for w in words] == [1, 2, 2, 2, 2, 1, 1, 0, 0, 0, 0]


def test_toxicity_is_learned_and_quotation_told_apart(spark):
    rng = random.Random(6)
    plain = [f"p{chr(97 + i % 26)}{chr(97 + i // 26)}word" for i in range(300)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = "blockhead"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert list(model.terms) == ["blockhead"]
    docs = table(spark, [*ODD, (1, "you blockhead"), (2, 'the report says "blockhead" there'), (3, "a fine day")])
    kept = toxicity.without_toxic(docs, model)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 900, 901, 902, 903, 904, 905]


def test_insults_that_clean_documents_quote_are_learned(spark):
    rng = random.Random(7)
    plain = [f"p{chr(97 + i % 26)}{chr(97 + i // 26)}word" for i in range(300)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = "blockhead"
        elif i % 5 == 1:
            words[rng.randrange(30)] = '"blockhead"'
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert list(model.terms) == ["blockhead"]
    docs = table(spark, [(1, "you blockhead"), (2, 'he shouted "blockhead" there')])
    assert [r["doc_id"] for r in toxicity.without_toxic(docs, model).collect()] == [2]


def test_insults_with_endings_match_when_misspelled(spark):
    rng = random.Random(8)
    plain = [f"p{chr(97 + i % 26)}{chr(97 + i // 26)}word" for i in range(300)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = "blockheads" if i % 25 == 0 else "blockhead"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert model.terms == {"blockhead": True}
    lexicon = toxicity.Lexicon(model.terms, model.forms)
    assert [lexicon.match(w) for w in ("blockhead", "blockheads", "bl0ckhead", "bl0ckheads", "blackbird")] == [1, 1, 2, 2, 0]


def arc(version, records):
    about = b"%d 0 Test\nfields\n" % version
    extra = b"" if version == 1 else b"200 - - 0 test.arc "
    out = b"filedesc://test.arc 0.0.0.0 2019 text/plain " + extra + b"%d\n" % len(about) + about + b"\n"
    return out + b"".join(url + b" 192.0.2.1 20190501 text/html " + extra + b"%d\n" % len(body) + body + b"\n" for url, body in records)


def test_archives_make_the_round_trip(spark, tmp_path):
    from pyspark.sql import functions as F

    long = b"\r\n\r\nWARC/1.1\r\n\xff" + b"x" * 200
    bodies = [long, b"short", long, b"", b"short", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + long]
    (tmp_path / "arc").mkdir()
    for version in (1, 2):
        (tmp_path / "arc" / f"{version}.arc").write_bytes(arc(version, [(b"http://a.example/%d %d" % (version, k), b) for k, b in enumerate(bodies)]))
    found = archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), F.col("url")).collect()
    kinds = {r["fields"]["warc-target-uri"]: r["fields"]["warc-type"] for r in found}
    assert len(found) == 12 and Counter(kinds.values()) == {"resource": 7, "revisit": 5}
    for r in found:
        body = bodies[int(r["fields"]["warc-target-uri"].split()[1])].removeprefix(b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n")
        assert r["fields"]["warc-payload-digest"] == "sha256:" + hashlib.sha256(body).hexdigest()
        assert bytes(r["payload"]) == (b"" if r["fields"]["warc-type"] == "revisit" else body)
        assert r["fields"]["warc-date"] == "2019-05-01T00:00:00Z"
    with pytest.raises(ValueError, match="cut short"):
        list(archives.arc_records(io.BytesIO(b"http://a 1 2019 text/html 9\nabc")))
