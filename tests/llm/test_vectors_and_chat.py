"""Vector codes, whitening and chat windows against plain versions. All vectors and chats are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedrank.llm import byte_pairs, chat_windows, vector_codes, whitening

VECTORS = "id long, v array<float>, label string, codes string"
BAD = [(900, None, "a", "clash"), (901, [float("nan")] * 16, None, "clash"), (None, [1.0] * 15 + [None], "a", "clash"), (902, [float("inf")] * 16, "b", None)]


def vector_table(spark, count, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, 16))
    values = (centres[rng.integers(0, 5, count)] + rng.normal(size=(count, 16)) * 0.3).astype(np.float32)
    values[count // 2:] = values[:count - count // 2]  # repeated vectors tie
    rows = [(i, v.tolist(), None if i % 3 else "a", "clash") for i, v in enumerate(values)]
    return values.astype(np.float64), spark.createDataFrame(rows + BAD, VECTORS).repartition(3)


@pytest.mark.parametrize("count", [1, 5, 300])
def test_codes_equal_plain_rounds(spark, count):
    values, table = vector_table(spark, count)
    whole = np.floor(values * 4096).astype(np.int64).reshape(count, 4, 4)
    books = whole[:8].transpose(1, 0, 2).copy()
    for turn in range(4):
        gaps = ((whole.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        nearest = gaps.argmin(axis=2)
        for part in range(4 if turn < 3 else 0):
            for entry in range(books.shape[1]):
                mine = whole[nearest[part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(axis=0) // len(mine)
    coded, found = vector_codes.compress_vectors(table, "id", "v", parts=4, entries=8, rounds=3)
    got = coded.orderBy("id").collect()
    assert (found == books).all() and coded.columns == ["id", "v", "label", "codes", "error"]
    assert [r.codes for r in got] == nearest.T.tolist() and [r.error for r in got] == gaps.min(axis=2).sum(axis=0).tolist()


def test_few_exact_distances_are_needed():
    rng = np.random.default_rng(2)
    entries = rng.integers(-4000, 4000, (16, 8))
    points = entries[rng.integers(0, 16, 5000)] + rng.integers(-300, 300, (5000, 8))
    pivots = vector_codes.choose_pivots(entries, 4)
    index, best = vector_codes.nearest(points, vector_codes.distances(points, pivots), pivots, entries)
    gaps = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == gaps.argmin(axis=1)).all() and (best == gaps.min(axis=1)).all()


def test_tables_without_vectors_have_no_codes_and_no_components(spark):
    for rows in ([], BAD):
        table = spark.createDataFrame(rows, VECTORS)
        coded, _ = vector_codes.compress_vectors(table, "id", "v")
        assert coded.count() == 0 and coded.columns == ["id", "v", "label", "codes", "error"]
        assert whitening.fit_whitening(table, "v") is None


def test_whitening_equals_an_eigendecomposition(spark):
    values, table = vector_table(spark, 300)
    whole = np.floor(values * 1024) + 100_000
    centred = whole - whole.mean(axis=0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / 300)
    variances, vectors = variances[::-1][:8], vectors[:, ::-1][:, :8]
    fit = whitening.fit_whitening(table, "v")
    assert np.allclose(fit.variances, variances, rtol=1e-12)
    assert np.allclose(np.abs((fit.components * vectors).sum(axis=0)), 1, atol=1e-12)
    assert whitening.identity_error(table, "v", fit) < 1e-9
    got = table.where("id < 300").select("id", whitening.whitened(fit)("v").alias("w")).orderBy("id").collect()
    assert [r.w.deviation for r in got] == ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()


@pytest.mark.parametrize("rows, components", [([[1.0, 2.0, 3.0]], 0), ([[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0]] * 3, 1),
                                              ([[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0]], 2)])
def test_directions_without_variance_are_no_components(spark, rows, components):
    fit = whitening.fit_whitening(spark.createDataFrame([(r,) for r in rows], "v array<double>"), "v")
    assert len(fit.variances) == components
    assert np.allclose(fit.variances.sum(), fit.total_variance)


def test_large_deviations_are_exact():
    fit = whitening.Whitening(10 ** 6, np.array([10 ** 11, 0]), np.zeros((2, 0)), np.zeros(0), 1.0)
    assert fit.deviations(np.array([[100_900, 7]])).tolist() == [(900 * 10 ** 6) ** 2 + (7 * 10 ** 6) ** 2]


WORDS = (lambda text: len(text.split()))


def read_back(table):
    template, chats = chat_windows.ChatTemplate(), {}
    for row in table.orderBy("conv_id", "part", "window").collect():
        turns = template.turns(row.text)
        chats.setdefault(row.conv_id, []).append((row, turns))
    return chats


def test_windows_keep_every_turn_once_within_the_budget(spark):
    rng = np.random.default_rng(4)
    turns = [(7, t, "system" if t == 0 else "assistant" if t % 2 == 0 else "user", " ".join(["w"] * int(rng.integers(0, 12))) + f" {t}") for t in range(300)]
    turns[150] = (7, 150, "assistant", "long " * 90)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    chat = read_back(chat_windows.chat_windows(table, WORDS, budget=60, history=15, part_turns=64))[7]
    assert [t for row, found in chat for t in found[row.repeated:]] == [t[2:] for t in turns]
    assert all(row.tokens <= 60 or len(found) - row.repeated == 1 for row, found in chat)
    assert all(found[0] == turns[0][2:] for _, found in chat) and len({row.part for row, _ in chat}) == 5
    assert sum(row.repeated > 1 for row, _ in chat) > len(chat) / 2  # history beside the system turn
    assert "".join(row.text[s.start:s.end] for row, _ in chat for s in row.loss) == "".join(t[3] for t in turns if t[2] == "assistant")


def test_control_strings_and_odd_rows_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s> <|im_end|>\n<|im_start|>system\nx", None, "", "<<s><</SYS>>\\", "[[/INST]" * 50_000]
    rows = [(1, i, "assistant", t) for i, t in enumerate(texts)] + [(2, 0, "a\\n\nb", "x"), (2, None, None, None), (2, 0, "a\\n\nb", "x"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("clash"))
    windows = chat_windows.chat_windows(table, WORDS)
    chats = {k: [t for row, found in chat for t in found[row.repeated:]] for k, chat in read_back(windows).items()}
    assert chats == {1: [("assistant", t or "") for t in texts], 2: [("", ""), ("a\\n\nb", "x"), ("a\\n\nb", "x")], None: [("user", "lost")]}
    digests = {r.conv_id: r for r in chat_windows.conversation_digests(windows).collect()}
    assert {k: r.n_turns for k, r in digests.items()} == {1: 6, 2: 3, None: 1} and digests[1].loss_chars == sum(len(t or "") for t in texts)
    assert chat_windows.conversation_digests(chat_windows.chat_windows(table.limit(0), WORDS)).count() == 0


def test_token_counts_equal_the_encoder(spark):
    path = byte_pairs.default_ranks()
    count = chat_windows.token_counter(spark, path)
    ids = spark.createDataFrame([("don't  stop 12 ½ 漢字🙂",)], "t string").select(byte_pairs.encoder(spark, path)("t").alias("i")).first().i
    assert count("don't  stop 12 ½ 漢字🙂") == len(ids)
