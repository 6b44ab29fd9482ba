"""Each corpus operator against a direct computation on small made-up texts, odd rows included."""

import collections
import json
import os
import random
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rivulet.llm import (batches, decontaminate, line_dedup, near_copies, ngram_model, packing, quality_rules,
                         range_coding, repeated_bytes, sharding, site_quality, token_counts, token_files)
from rivulet.llm.tokenizing import TextEncoder, encoded
from rivulet.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, row string, n int, kept int, runs int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentences(draw, count, words=12):
    letters = ["ba", "ko", "ri", "te", "mu", "sa", "lén", "do"]
    return "\n".join(" ".join("".join(draw.choices(letters, k=3)) for _ in range(words)) for _ in range(count))


def made_up_texts():
    """Texts invented for the tests: unique ones, copies, near copies, a shared passage and odd ones."""
    draw = random.Random(7)
    base, passage = sentences(draw, 8), sentences(draw, 3)
    texts = [sentences(draw, 5) for _ in range(12)]
    texts += [base, base, base.replace("ba", "BA", 1)]
    for place in range(0, 60, 10):
        words = base.split(" ")
        words[place] = f"edit{place}"
        texts.append(" ".join(words))
    texts += [f"{sentences(draw, 2)}\n{passage}\n{sentences(draw, 1)}" for _ in range(4)]
    texts += [None, "", " \n ", "one", "one", "two Words", "x" * 700, "tik tok " * 90, "é ß ü, a.b"]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "xx", f"s{i % 3}", "r", 1, 2, 3) for i, text in enumerate(made_up_texts())]
    rows += [rows[0], rows[12], (None, rows[3][1], None, None, None, None, None, None), (None, None) + (None,) * 6]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(documents):
    return [(row.doc_id, row.text) for row in documents.collect()]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, None if i % 5 else 0) for i in range(20)] + [(None, 1, 1)],
                                 "doc_id long, quality int, toxic int")


def result(frame, *columns):
    return collections.Counter(tuple(row) for row in frame.select(*columns).collect())


def lowered(text):
    return (text or "").encode().lower()


def test_token_counts_equal_greedy_longest_match(documents, rows):
    with open(TOKENIZER, encoding="utf-8") as file:
        pieces = set(token_counts.byte_pieces(json.load(file)["model"]["vocab"]))

    def greedy(word):
        letters, at, count = (*word, token_counts.WORD_END), 0, 0
        while at < len(letters):
            at = next(end for end in range(len(letters), at, -1) if letters[at:end] in pieces)
            count += 1
        return count

    expected = collections.Counter(
        (key, len(lowered(text).split()), sum(map(greedy, lowered(text).split()))) for key, text in rows)
    assert result(token_counts.token_counts(documents, TOKENIZER), "doc_id", "n_words", "n_tokens") == expected


def test_piece_counter_without_single_letters():
    counter = token_counts.PieceCounter([(97,), (97, 98, 99), (98, 256), (256,)])
    assert [counter.count(word) for word in (b"ab", b"abc", b"a", b"zz")] == [2, 2, 2, 1]


def test_later_copies_of_line_runs_go(documents, rows):
    least = 20
    lines = {key: [line for line in key[1].split("\n") if line.split()] for key in set(rows) if key[1] is not None}
    order = sorted(lines, key=lambda key: (key[0] is not None, key[0] or 0))
    runs = collections.defaultdict(list)
    for number, key in enumerate(order):
        for i in range(len(lines[key])):
            for j in range(i + 1, len(lines[key]) + 1):
                if sum(len(line.split()) for line in lines[key][i:j]) >= least:
                    runs[tuple(lines[key][i:j])].append((number, i, j))
    gone = {(number, at) for places in runs.values() for number, i, j in sorted(places)[1:] for at in range(i, j)}
    expected = collections.Counter(
        (key[0], None if key[1] is None else [
            line for i, line in enumerate(lines[key]) if (order.index(key), i) not in gone].__str__()) for key in rows)
    left = line_dedup.without_repeated_lines(documents, least_words=least)
    assert left.columns == documents.columns and gone
    found = collections.Counter((row.doc_id, None if row.text is None else str(
        [line for line in row.text.split("\n") if line.split()])) for row in left.collect())
    assert found == expected


def test_benchmark_words_are_found(spark, documents, rows):
    texts = made_up_texts()
    items = [(1, " ".join(texts[2].split()[5:30])), (2, "Two words"), (3, "one"), (4, None), (5, ""),
             (6, "never seen here"), (7, " ".join(texts[21].split()[24:45])), (7, " ".join(texts[21].split()[24:45])),
             (None, "tik tok tik")]
    windows = collections.defaultdict(set)
    words = lambda text: bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in lowered(text)).split()
    for item, text in items[:-1]:
        own = words(text)
        for i in range(len(own) - min(13, len(own)) + 1 if own else 0):
            windows[tuple(own[i:i + 13])].add(item)
    expected = collections.Counter()
    for key, text in rows:
        own, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        expected[key, len(own), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(own)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = decontaminate.contamination(documents, benchmark)
    assert result(out, "doc_id", "n_words", "n_hit", "n_items", "contaminated") == expected
    left = decontaminate.without_contaminated(documents, benchmark)
    assert left.columns == documents.columns
    assert left.count() == sum(count for key, count in expected.items() if not key[4])


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_groups_of_near_copies(documents, rows, length, percent):
    sets = []
    for _, text in rows:
        own = lowered(text).split()
        sets.append({tuple(own[i:i + length]) for i in range(max(1, len(own) - length + 1))} if own else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                group = [group[j] if value == group[i] else value for value in group]
    smallest = {g: min((rows[i][0] for i, value in enumerate(group) if value == g and rows[i][0] is not None), default=None)
                for g in group}
    expected = collections.Counter((key, len(one), smallest[g]) for (key, _), one, g in zip(rows, sets, group))
    assert result(near_copies.near_copy_groups(documents, length, percent), "doc_id", "n_shingles", "component_id") == expected
    left = near_copies.one_of_each_group(documents, length, percent)
    assert left.columns == documents.columns and left.where("doc_id in (12, 13, 14)").count() == 1


def test_dropping_emptied_documents_cuts_texts_once(spark, documents, capsys):
    corpus_pipeline.drop_repeated_lines(spark, documents, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_pipeline_drops_copies_with_words_added(spark):
    """The texts are made up: one of 100 words, and its copy with 15 more."""
    words = [f"word{i}" for i in range(115)]
    texts = spark.createDataFrame([(1, " ".join(words[:100])), (2, " ".join(words))], "doc_id long, text string")
    assert [row.doc_id for row in corpus_pipeline.drop_near_copies(spark, texts, "").collect()] == [1]


def test_one_row_stays_of_repeated_documents(spark):
    """The texts are made up; document 1 comes twice with another source, document 2 three times alike."""
    rows = [(1, "a b c d", "x", {"k": 1}), (1, "a b c d", "y", {"k": 2}), (2, "e f g h", "x", None), (2, "e f g h", "x", None),
            (2, "e f g h", "x", None), (3, None, "x", None), (3, None, "y", None), (None, "", "z", None), (4, "a b c d", "x", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, `source.name` string, marks map<string,int>")
    left = [tuple(row) for row in near_copies.one_of_each_group(documents).collect()]
    assert sorted((row[0] or 0, row[1] or "") for row in left) == [(0, ""), (1, "a b c d"), (2, "e f g h"), (3, "")]
    again = near_copies.one_of_each_group(documents.repartition(5, "`source.name`")).collect()
    assert all(row in rows for row in left) and sorted(map(str, left)) == sorted(str(tuple(row)) for row in again)


def test_sketches_of_long_sets_differ_in_no_more_bits_than_the_sets():
    draw = np.random.default_rng(4)
    for size in (1, 2000, 4090, 30_000):
        values = np.unique(draw.integers(0, 1 << 62, size, dtype=np.uint64))
        near, far = np.append(values[size // 10:], np.uint64(7)), draw.integers(0, 1 << 62, size, dtype=np.uint64)
        sets = [values, near, far]
        owner = np.repeat(np.arange(3), [len(one) for one in sets])
        sketches = near_copies.parity_sketches(owner, np.concatenate(sets), near_copies.sketch_widths(np.bincount(owner)))
        apart = near_copies.bits_apart(pd.Series([sketches[0]] * 2), pd.Series(sketches[1:]))
        assert apart[0] <= len(np.setxor1d(values, near)) and (size < 2 or apart[1] > size // 3)
    assert not len(near_copies.bits_apart(pd.Series([], dtype=object), pd.Series([], dtype=object)))


@pytest.mark.parametrize("percent", [67, 80, 90])
def test_frequent_shingles_are_indexed_in_pairs(percent):
    draw = np.random.default_rng(3)
    for size in (9, 40, 500):
        values = np.unique(draw.integers(0, 1 << 62, size, dtype=np.uint64))
        for _ in range(30):
            other = np.delete(values, draw.choice(len(values), len(values) * (100 - percent) // 100, replace=False))
            keys = [set(near_copies.index_keys(one, np.ones(len(one), bool), percent).tolist()) for one in (values, other)]
            assert len(other) == len(values) or keys[0] & keys[1]


def test_range_coding_round_trip():
    draw = np.random.default_rng(5)
    for lengths in ([], [1], [5, 0, 2048, 7], [3] * 50):
        lengths = np.array(lengths, np.int64)
        ids = np.minimum(draw.geometric(0.01, int(lengths.sum())), 900)
        table = range_coding.FrequencyTable(*np.unique(ids, return_counts=True))
        words, counts, states = range_coding.encode(ids, lengths, table)
        assert np.array_equal(range_coding.decode(words, counts, states, lengths, table), ids)


def own_ids(rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [(key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]) for key, text in rows]


def test_token_files_give_all_ids_back(spark, documents, rows, tmp_work):
    token_files.write_token_files(documents, TOKENIZER, tmp_work + "/ids")
    found = token_files.read_token_files(spark, tmp_work + "/ids").collect()
    expected = collections.Counter((key, np.array(ids, "<u4").tobytes()) for key, ids in own_ids(rows))
    assert collections.Counter((row.doc_id, bytes(row.ids)) for row in found) == expected
    total = 0
    for row in sorted(found, key=lambda row: row.start):
        assert row.start == total and row.ids_crc32 == zlib.crc32(row.ids)
        total += row.n_tokens
    keys = [row.doc_id for row in sorted(found, key=lambda row: row.start) if row.doc_id is not None]
    assert keys == sorted(keys)


def test_token_ids_are_coded_once(documents, rows, tmp_work, monkeypatch):
    coder, log = token_files.encode, tmp_work + "/coded"

    def noted(ids, lengths, table):
        with open(log, "a", encoding="utf-8") as file:
            file.write(f"{len(ids)}\n")
        return coder(ids, lengths, table)

    monkeypatch.setattr(token_files, "encode", noted)
    token_files.write_token_files(documents, TOKENIZER, tmp_work + "/once")
    with open(log, encoding="utf-8") as file:
        assert sum(map(int, file)) == sum(len(ids) for _, ids in own_ids(rows))


def test_remembered_words_give_the_ids_of_whole_texts():
    # words and punctuation invented for the test
    texts = ["Ba, ko. RI.,", ",", "...a", " x. y,\tz.\v.", "a.b, c.\x1cd", "ÉTÉ, İx. ß.", "a's, b-.", None, "", "7, 7.5."]
    encoder = TextEncoder(TOKENIZER, 2)
    for column in (pa.array(texts), pa.array(["no", *texts]).slice(1)):
        found = [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(column)]
        assert found == [ids for _, ids in own_ids(enumerate(texts))]


def test_each_word_is_encoded_once_whatever_closes_it():
    # words and punctuation invented for the test
    encoder = TextEncoder(TOKENIZER, 2)
    encoder.encode(pa.array(["Bako! bako? bako, (bako", "lén) LéN lén."]))
    assert sorted(encoder.words.to_pylist()) == sorted(["bako", "(bako", "lén", *"!?,)."])


def test_words_of_odd_characters_give_the_ids_of_whole_texts():
    # characters strung together at random for the test
    draw = random.Random(3)
    parts = [*"aBéÉİßñ'’,.!?\")(*$|<>7² \n&;:×ŉ中я-", "'s", "e\u0301", "\u0338", "\x1c", "\u2003", "<|endoftext|>", ". ", "\u212a"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    encoder = TextEncoder(TOKENIZER, 2)
    found = [*encoder.encode(pa.array(texts[:1500])), *encoder.encode(pa.array(texts[1500:]))]
    assert [np.frombuffer(ids, encoder.kind).tolist() for ids in found] == [ids for _, ids in own_ids(enumerate(texts))]


def test_words_are_encoded_in_small_portions():
    portions = []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            portions.append(sum(map(len, texts)))
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, texts = Tokenizer.from_file(TOKENIZER), [f"word{i} and more" for i in range(500)] + [""]
    found = [ids.tolist() for ids in encoded(Watched(), texts, np.dtype("<u2"), most=1000)]
    assert found == [one.ids for one in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert len(portions) > 5 and max(portions) < 1100


def test_freed_memory_leaves_the_process_between_batches():
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    given = batches.sparing(iter([pa.record_batch({"text": ["a"]})] * 2))
    next(given)
    parts = [np.ones(8000) for _ in range(2000)]
    kept = parts[::-100]
    del parts
    before = resident()
    assert next(given).num_rows == 1 and len(kept) == 20
    assert before - resident() > 100_000_000


def test_windows_of_the_pipeline_are_packed_in_small_batches(spark, documents, capsys, monkeypatch):
    sizes, plain = [], corpus_pipeline.packed

    def watched(*given):
        sizes.append(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch"))
        return plain(*given)

    monkeypatch.setattr(corpus_pipeline, "packed", watched)
    windows = corpus_pipeline.pack_windows(spark, documents, "")
    windows.explain()
    assert sizes == ["2m"] and "MapInArrow" not in capsys.readouterr().out
    assert windows.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()


def test_finding_benchmark_words_starts_no_python_workers(spark, tmp_work, capsys):
    spark.range(3).selectExpr("id AS doc_id", "'one two three four' AS text").write.parquet(f"{tmp_work}/texts")
    known = spark.range(1).selectExpr("'one' AS a", "'two' AS b", "'three' AS c", "7L AS shingle")
    found = decontaminate.shared_shingles(spark.read.parquet(f"{tmp_work}/texts"), known)
    found.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "ExistingRDD" not in plan and "Python" not in plan
    assert found.where("shingle = 7").count() == 3


def test_long_columns_of_text_need_little_memory():
    texts = pa.array([sentences(random.Random(i), 40) for i in range(600)])
    tracemalloc.start()
    for chunk in batches.text_chunks(texts, lower=True):
        near_copies.distinct_shingles(chunk, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 1 << 20 and peak < 16 << 20


def test_windows_hold_every_id_once(documents, rows):
    pieces = packing.packed(documents, TOKENIZER, capacity=256).collect()
    windows = collections.defaultdict(list)
    for piece in pieces:
        windows[piece.sequence_id].append((piece.offset, piece.length))
        assert piece.length * 4 == len(piece.ids) and piece.ids_crc32 == zlib.crc32(piece.ids)
    for held in windows.values():
        held.sort()
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 256
    expected = own_ids(rows)
    assert sum(piece.length for piece in pieces) == sum(len(ids) for _, ids in expected)
    text = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == 5), key=lambda p: p.start))
    assert text == np.array(dict(expected)[5], "<u4").tobytes()


def test_shards_only_grow_into_the_new_one(documents):
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    before, after = sharding.jump_shard(keys, 24), sharding.jump_shard(keys, 25)
    moved = before != after
    assert set(after[moved]) == {24} and abs(moved.mean() - 1 / 25) < 0.01
    slots = collections.defaultdict(list)
    for row in sharding.shard_rows(documents, 4).collect():
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 4)
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert sum(map(len, slots.values())) == documents.count()


def test_text_statistics(documents, rows, labels):
    expected = collections.Counter()
    for key, text in rows:
        own, seen, again = (text or "").encode().split(), set(), 0
        grams = collections.Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        inside = {j for i in range(len(own) - 4) if grams[tuple(own[i:i + 5])] > 1 for j in range(i, i + 5)}
        for line in (text or "").encode().split(b"\n"):
            again += bool(line.split()) and line in seen
            seen.add(line)
        expected[key, len(own), sum(len(word.decode()) for word in own), again, len(inside),
                 len(own) < 10 or 100 * len(inside) > 20 * len(own)] += 1
    out = quality_rules.quality_verdicts(documents, labels)
    assert result(out, "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed") == expected


def test_classifier_on_held_out_texts():
    draw = random.Random(2)
    texts = [sentences(draw, 2) + (" gribble" if i % 4 == 0 else "") for i in range(600)]
    target = np.array([i % 4 == 0 for i in range(600)], float)
    model = ngram_model.fit(pa.array(texts[:400]), target[:400])
    right = (model.probability(pa.array(texts[400:])) > 0.5) == (target[400:] > 0)
    assert right.mean() > 0.98


@pytest.mark.parametrize("largest", [4096, 2])
def test_repeated_strings_go(documents, rows, monkeypatch, largest):
    monkeypatch.setattr(repeated_bytes, "LARGEST_BUCKET", largest)
    length, data = 60, [(key, (text or "").encode()) for key, text in rows]
    count = collections.Counter(text[i:i + length] for _, text in data for i in range(len(text) - length + 1))
    expected = collections.Counter()
    for key, text in data:
        gone = {j for i in range(len(text) - length + 1) if count[text[i:i + length]] > 1 for j in range(i, i + length)}
        expected[key, len(text), len(gone), sum(i - 1 not in gone for i in gone),
                 bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    out = repeated_bytes.without_repeated_bytes(documents, length).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out) == expected


def test_site_record_moves_the_verdict(spark):
    draw = random.Random(4)
    rows = [(i, sentences(draw, 2) + (" gribble" if (i % 2 == 0) == (i % 8 < 7) else ""), "xx", f"s{i % 2}")
            for i in range(400)] + [(None, None, None, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    marks = spark.createDataFrame([(i, int("gribble" not in rows[i][1]), 0) for i in range(0, 400, 2)]
                                  + [(i, int("gribble" not in rows[i][1]), 0) for i in range(1, 400, 2)],
                                  "doc_id long, quality int, toxic int")
    out = site_quality.judged(made, marks, "source", "lang")
    assert out.count() == 401
    by_site = {row.source: row.host_rate for row in out.where("doc_id < 2").collect()}
    assert by_site["s0"] > by_site["s1"]
    left = site_quality.accepted(made, marks, "source", "lang")
    assert left.columns == made.columns and not left.where("text like '%gribble%'").count()


def test_empty_tables(spark, documents, labels, tmp_work):
    none, benchmark = documents.limit(0), spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    token_files.write_token_files(none, TOKENIZER, tmp_work + "/none")
    for frame in (token_counts.token_counts(none, TOKENIZER), line_dedup.without_repeated_lines(none),
                  decontaminate.contamination(none, benchmark), near_copies.near_copy_groups(none),
                  token_files.read_token_files(spark, tmp_work + "/none"), sharding.shard_rows(none, 3),
                  quality_rules.quality_verdicts(none, labels), repeated_bytes.without_repeated_bytes(none),
                  packing.packed(none, TOKENIZER), site_quality.judged(none, labels.limit(0), "source", "lang")):
        assert frame.count() == 0
    assert not decontaminate.contamination(documents, benchmark.limit(0)).where("contaminated").count()


def test_steps_leave_no_copy_of_the_texts(spark):
    """The texts are made up: random letters, which no file format can shrink."""
    draw = random.Random(8)
    rows = [(i, " ".join("".join(draw.choices("abcdefghijklmnop", k=9)) for _ in range(400)), "xx", f"s{i % 3}")
            for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    benchmark = spark.createDataFrame([(1, rows[5][1])], "item_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    size = sum(len(row[1]) for row in rows)

    def held():
        return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(work_dir(spark)) for name in names)

    for stage in (lambda: site_quality.accepted(texts, labels, "source", "lang"),
                  lambda: line_dedup.without_repeated_lines(texts), lambda: near_copies.one_of_each_group(texts),
                  lambda: decontaminate.without_contaminated(texts, benchmark)):
        before = held()
        left = stage()
        assert held() - before < size / 10
        assert 0 < left.count() <= len(rows)
