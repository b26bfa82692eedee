import base64
import hashlib
import itertools
import random

import numpy as np

from keyloom.llm import chat, embeddings, warc
from keyloom.session import run_dir


def test_archives_round_trip(spark):
    # Invented pages; 2, 5 and 9 are equal.
    pages = [(i, f"http://example.org/{i}", "<p>same</p>" if i in (2, 5, 9) else f"<p>{i}</p>\r\n\r\nx" * i) for i in range(12)]
    pages += [(20, None, None), (21, "u\nv", ""), (None, "w", "<p>same</p>"), (3, pages[3][1], pages[3][2])]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, refers_to int")
    folder = run_dir(spark, "test-archives")
    found = warc.read_archives(spark, folder, warc.write_archives(table, folder)).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    keeper = {digest(h): i for i, _, h in sorted(p for p in pages if p[0] is not None)}
    refers = lambda i, h: keeper[digest(h)] if i is not None and i < keeper[digest(h)] else None
    assert sorted(map(repr, ((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found))) == sorted(
        map(repr, ((i, len((h or "").encode()), digest(h), refers(i, h)) for i, _, h in pages))
    )
    assert all((r.record_type == "revisit") == (r.refers_to is not None) == (r.payload is None) for r in found)
    empty = run_dir(spark, "test-archives")
    assert warc.read_archives(spark, empty, warc.write_archives(table.limit(0), empty)).count() == 0


def test_archive_folders_on_cluster_storage(spark):
    assert warc.archive_uri(spark, "/data/archives") == "file:/data/archives"
    assert warc.archive_uri(spark, "s3a://bucket/archives") == "s3://bucket/archives"
    assert warc.archive_uri(spark, "hdfs://name:8020/archives") == "hdfs://name:8020/archives"


def test_least_cost_roles_equal_brute_force():
    def cost(roles, path):
        total, state = 0, chat.START
        for role, to in zip(roles, path):
            total, state = total + chat._step(state, role, to), to
        return total + chat.ENDS[state]

    r = random.Random(2)
    for _ in range(200):
        roles = [r.choice([0, 1, 2, None]) for _ in range(r.randrange(2, 7))]
        least = min(cost(roles, p) for p in itertools.product(range(3), repeat=len(roles)))
        cut = r.randrange(1, len(roles))
        border = chat.border_roles([chat.cost_matrix(roles[:cut]), chat.cost_matrix(roles[cut:])])[0]
        assert cost(roles, chat.best_roles(roles)) == least
        assert cost(roles, chat.best_roles(roles[:cut], chat.START, border) + chat.best_roles(roles[cut:], border)) == least


def test_repaired_conversations(spark):
    # Invented chat turns, among them a conversation over several segments.
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "gpt", "c"), (2, 0, "assistant", "d"), (3, None, None, None), (None, 0, "user", "e")]
    turns += [(4, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(1200)]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, part string")
    found = chat.repaired(table).collect()
    assert len(found) == len(turns)
    text = lambda conv: "".join(r.rendered for r in sorted((r for r in found if r.conv_id == conv), key=lambda r: r.turn or 0))
    assert text(1) == "<|im_start|>user\na\n\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert text(2).startswith("<|im_start|>user\n") and text(2).endswith("<|im_start|>assistant\n<|im_end|>\n") or "<|im_start|>assistant\nd" in text(2)
    assert text(4) == "".join(f"<|im_start|>{t[2]}\n{t[3]}<|im_end|>\n" for t in turns if t[0] == 4)
    assert chat.repaired(table.limit(0)).count() == 0


def test_linked_vectors_equal_brute_force(spark):
    r = np.random.default_rng(3)
    centres = r.standard_normal((60, 12))
    x = {i: centres[r.integers(60)] + r.standard_normal(12) * r.choice([0.01, 0.1, 0.3]) for i in range(300)}
    odd = [(300, None), (301, [0.0] * 12), (302, [float("nan")] * 12), (303, [None] + [1.0] * 11), (304, [1.0, 2.0]), (305, [2.0, 4.0]), (0, x[0].tolist())]
    rows = [(i, v.tolist(), "l") for i, v in x.items()] + [(i, v, "l") for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    found = {row.vec_id: row for row in embeddings.linked_vectors(table).collect()}
    units = np.stack([x[i] / np.linalg.norm(x[i]) for i in range(300)])
    near = units @ units.T >= 0.9
    label = np.arange(300)
    for _ in range(300):
        label = np.array([label[row].min() for row in near])
    assert [found[i].n_links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(300)] == label.tolist()
    assert [found[i].n_links for i in range(300, 306)] == [0, 0, 0, 0, 1, 1] and found[305].component_id == 304
    assert embeddings.linked_vectors(table.limit(0)).count() == 0


def test_audits_draw_new_vectors(spark):
    r = np.random.default_rng(5)
    x = np.repeat(r.standard_normal((1500, 16)), 2, axis=0)  # pairs of equal vectors
    units = embeddings.unit_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    known = spark.createDataFrame([], "a long, b long, cosine double")
    found, complete = embeddings._audit(units, known, 0.999, 2)
    assert not complete and 200 < found.count() < 1500
    assert not embeddings._audit(units, found, 0.999, 3)[1]


def test_rare_links_are_found(spark):
    r = np.random.default_rng(6)
    x = r.standard_normal((4000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    for i in range(60):  # each of these has one near copy, all others have none
        side = x[i + 100] - (x[i + 100] @ x[i]) * x[i]
        cosine = r.uniform(0.905, 0.98)
        x[i + 100] = cosine * x[i] + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {row.vec_id: row.component_id for row in embeddings.linked_vectors(table).where("n_links > 0").collect()}
    assert found == {i + k: i for i in range(60) for k in (0, 100)}
