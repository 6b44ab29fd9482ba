"""Vector links, clusters and token alignment against plain versions on small rows, odd ones included."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import vector_copies as copies
from rivulet.llm.centroid_clusters import CentroidLists, clustered
from rivulet.llm.token_alignment import ByteTokenizer, PieceTokenizer, aligned_documents

VECTORS = "vec_id long, embedding array<float>, label int"
ODD_VECTORS = [(9001, None, 1), (9002, [], 1), (9003, [0.0] * 8, 1), (9004, [1.0, None] * 4, 1), (9005, [float("nan")] * 8, 1),
               (9006, [float("inf")] * 8, None), (9007, [1.0], 1), (9008, [2.0], 1)]


def near_groups(count, width, seed=3):
    """Random vectors, some with near copies, exact copies and stretched copies."""
    draw = np.random.default_rng(seed)
    base = draw.normal(size=(count, width))
    near = np.repeat(base[:count // 10], 12, axis=0)
    near += draw.normal(size=near.shape) * 0.12
    rows = np.concatenate((base, near, np.repeat(base[-2:], 40, axis=0), base[:5] * 3)).astype(np.float32)
    return [(i, row.tolist(), 0) for i, row in enumerate(draw.permutation(rows))]


@pytest.mark.parametrize("tile_rows", [copies.TILE_ROWS, 7])
def test_vector_links_match_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(copies, "TILE_ROWS", tile_rows)
    rows = near_groups(200, 8)
    out = {r["vec_id"]: r for r in copies.vector_copies(spark.createDataFrame(rows + ODD_VECTORS, VECTORS), reach=1).collect()}
    assert len(out) == len(rows) + len(ODD_VECTORS)
    matrix = np.array([row[1] for row in rows], np.float32).astype(float)
    length = np.sqrt((matrix ** 2).sum(1))
    linked = matrix @ matrix.T / length / length[:, None] >= 0.95
    assert [out[i]["n_links"] for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(linked, group, len(rows)).min(1)
    assert [out[i]["component_id"] for i in range(len(rows))] == group.tolist()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in out.values())
    assert {i: out[i]["n_links"] for i, _, _ in ODD_VECTORS} == {i: int(i in (9007, 9008)) for i, _, _ in ODD_VECTORS}
    assert out[9008]["component_id"] == 9007


def test_vector_links_are_found_with_the_usual_reach(spark):
    rows = near_groups(1500, 64)
    matrix = np.array([row[1] for row in rows], np.float32).astype(float)
    length = np.sqrt((matrix ** 2).sum(1))
    wanted = (matrix @ matrix.T / length / length[:, None] >= 0.95).sum() - len(rows)
    found = sum(r["n_links"] for r in copies.vector_copies(spark.createDataFrame(rows, VECTORS)).collect())
    assert 0.98 * wanted <= found <= wanted


def test_vectors_missing_everywhere(spark):
    for rows in ([], ODD_VECTORS[:6]):
        frame = spark.createDataFrame(rows, VECTORS)
        out = copies.vector_copies(frame).collect()
        assert [(r["n_links"], r["component_id"], r["kept"]) for r in out] == [(0, r["vec_id"], True) for r in out]
        assert len(out) == len(rows)
        assert [r["vec_id"] for r in clustered(frame, dimensions=8).collect()] == [i for i, _, _ in rows if i == 9003]


def test_threshold_walk_finds_the_nearest_centroid_and_its_ties():
    draw = np.random.default_rng(1)
    for width, span in ((1, 4), (3, 3), (20, 50)):
        centroids, points = draw.integers(-span, span, (16, width)), draw.integers(-2 * span, 2 * span, (500, width))
        away = ((points[:, None] - centroids) ** 2).sum(2)
        cluster, distance = CentroidLists(centroids).nearest(points)
        assert (cluster == away.argmin(1)).all() and (distance == away.min(1)).all()


def test_clusters_match_plain_rounds(spark):
    rows = near_groups(300, 8)
    extreme = [(8000, [3e38] * 8, 1), (8001, [-3e38] * 8, 1)]
    out = {r["vec_id"]: r for r in clustered(spark.createDataFrame(rows + ODD_VECTORS + extreme, VECTORS), dimensions=8).collect()}
    rows = rows + ODD_VECTORS[2:3] + extreme
    points = np.clip(np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 64), -2 ** 27, 2 ** 27).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())[:16]
    centroids = points[first]
    for step in range(4):
        away = ((points[:, None] - centroids) ** 2).sum(2)
        cluster, distance = away.argmin(1), away.min(1)
        if step < 3:
            centroids = np.stack([points[cluster == k].sum(0) // (cluster == k).sum() if (cluster == k).any() else centroids[k] for k in range(16)])
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert len(out) == len(rows)
    for place, (number, _, _) in enumerate(rows):
        k = cluster[place]
        assert tuple(out[number])[1:] == (k, distance[place], distance[cluster == k].sum(), distance.sum(), digest[k])


# Invented texts with every kind of blank, special tokens as plain text, and characters that a tokenizer can't spell again.
TEXTS = ["Plain words here. Plain words there.", " led by a blank", "two  blanks   three", "ends in blanks  ", " ", "  ", "a", "\n\n a \n b\t c",
         "line one\nline two \n line three", "no  break 　 wide  thin  x", "<|endoftext|> and <s> </s> <0x41>", "under▁score", "▁",
         "naïve café Größe ação", "日本語 の 文章です。 全角", "emoji 👩‍👩‍👧 x 🎉🎉", "null\x00byte \x00", "it's we'll I'd 'tis", "1 22 333 4444 1,000.50", "﻿mark",
         "word " * 300, "x" * 3000, "tab\tseparated\tvalues \x85 next \x1c y", None, ""]


def plain_alignment(text, a_side, b_side):
    """Links and groups of one text from whole-text tokens, walked token by token."""
    whole = (" " + text).encode()
    ends = []
    for side, ids in ((a_side, a_side.encode([" " + text])[0]), (b_side, b_side.model.encode(text))):
        if b"".join(side.pieces[i] for i in ids) != whole:
            return None
        ends.append((ids, np.cumsum([len(side.pieces[i]) for i in ids])))
    (a, a_ends), (b, b_ends) = ends
    links = [(a[np.searchsorted(a_ends, end)], b[np.searchsorted(b_ends, end)]) for end in np.union1d(a_ends, b_ends)]
    shared, begin, groups = np.intersect1d(a_ends, b_ends), 0, []
    for end in shared:
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, at) if begin < e <= end) for ids, at in ends))
        begin = end
    return len(a), len(b), groups, links


@pytest.mark.parametrize("broadcast_pairs", [1000, 0])
def test_alignment_matches_whole_text_tokens(spark, broadcast_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rows = [(i, text, text) for i, text in enumerate(TEXTS + TEXTS[:3])]
    frame = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, links string").repartition(3)
    out = sorted(aligned_documents(frame, *files, broadcast_pairs=broadcast_pairs).collect())
    sides = ByteTokenizer(files[0]), PieceTokenizer(files[1])
    plain = [(i, plain_alignment(text, *sides) if text else None) for i, text, _ in sorted(rows + rows[:1], key=lambda row: row[0])]
    assert sum(found is None for _, found in plain) < 7
    count = Counter(link for _, found in plain if found for link in found[3])
    best = {}
    for (_, b), times in count.items():
        best[b] = max(best.get(b, 0), times)
    for row, (number, found) in zip(out, plain, strict=True):
        got = [row[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")]
        if found is None:
            assert got == [number, 0, 0, 0, 0, 0, 0, ""]
            continue
        n_a, n_b, groups, links = found
        assert got == [number, n_a, n_b, len(groups), len(links), sum(count[link] == best[link[1]] for link in links),
                       sum(count[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest()]
