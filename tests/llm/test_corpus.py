"""The corpus operators against plain Python on small rows made up for the tests."""

import itertools
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordersmith.llm import chat, exact, licenses, mixing, packing, passages, quality, simhash, topk, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "ti", "vo", "pel", "")]
ODD = [(None, "no id"), (900, None), (901, ""), (902, " \t\n"), (903, "x"), (904, "ü" * 50_000), (905, "long " * 9_000)]


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def rows_by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_exact_copies_keep_the_smallest_id(documents):
    texts = [(i, prose(i % 7, 20) + " " * (i % 3)) for i in range(60)] + ODD + [(903, "x")]
    got = exact.mark_copies(documents(texts)).collect()
    groups = {}
    for i, text in texts:
        key = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(hashlib.sha256(key.encode()).digest(), []).append(i)
    assert len(got) == len(texts)
    for r in got:
        own = groups[bytes(r.digest)]
        assert r.group_size == len(own)
        if r.doc_id is not None:
            assert r.keep_id == min(i for i in own if i is not None)
            assert r.kept == (r.keep_id == r.doc_id)
    assert exact.mark_copies(documents(texts).limit(0)).count() == 0


def test_minimal_perfect_hash_has_a_slot_for_each_digest():
    held = np.frombuffer(b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(5_000)), np.uint8).reshape(-1, 32)
    widths, bits, slots = exact.build_slots(held)
    assert sorted(slots) == list(range(5_000))
    assert (exact.find_slots(widths, bits, held) == slots).all()


def test_copies_are_removed_with_all_columns_kept(documents):
    docs = documents([(1, "a b"), (2, "a  b"), (2, "a  b"), (3, "c"), (3, "c"), (None, "a b")])
    kept = exact.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]


@pytest.mark.parametrize("crowd", [64, 2])
def test_near_copies_are_components_of_close_fingerprints(documents, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    texts = [(i, prose(i // 6, 400) + f" end{i}" * (i % 6)) for i in range(60)] + ODD[1:]
    got = rows_by_id(simhash.near_copies(documents(texts)))
    marks = {i: simhash.fingerprint(t) for i, t in texts}
    assert {i: r.fingerprint for i, r in got.items()} == marks
    component = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            near = [b for b in marks if ((marks[a] ^ marks[b]) & (2**64 - 1)).bit_count() <= simhash.MAX_BITS]
            component[a] = min(component[b] for b in near)
    assert {i: r.component_id for i, r in got.items()} == component
    assert len(set(component.values())) < len(component)


@pytest.mark.parametrize("crowd", [1_000, 1])
def test_repeated_passages_are_removed_to_the_byte(documents, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    shared = [prose(i, 120) for i in range(3)]
    texts = [(i, prose(100 + i, 80) + shared[i % 3] + "é" * (i % 4) + prose(200 + i, 30)) for i in range(12)]
    texts += [(20, "ab" * 700), (21, prose(7, 300)), (21, prose(7, 300)), *ODD[1:]]
    bodies = [(t or "").encode() for _, t in texts]
    places, size = {}, passages.MIN_BYTES
    for body in bodies:
        for at in range(len(body) - size + 1):
            places[body[at : at + size]] = places.get(body[at : at + size], 0) + 1
    expected = []
    for (i, _), body in zip(texts, bodies, strict=True):
        gone = np.zeros(len(body) + 2, int)
        for at in range(len(body) - size + 1):
            if places[body[at : at + size]] > 1:
                gone[at + 1 : at + size + 1] = 1
        kept = bytes(b for b, g in zip(body, gone[1:], strict=False) if not g)
        expected.append((i, kept, len(body) - len(kept), int((np.diff(gone) == 1).sum())))
    got = passages.remove_repeats(documents(texts)).collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got) == sorted(expected)


def test_mix_meets_its_targets(documents):
    names = ["a", "b", "c", None]
    texts = [(i, prose(i, 5 + i % 60)) for i in range(800)]
    docs = documents(texts, source=[names[i % 13 % 4] for i in range(800)])
    mixed = mixing.mix(docs).toPandas()
    assert mixed["copies"].between(0, 3).all() and len(mixed) == 800
    for _, rows in mixed.groupby("source", dropna=False):
        assert rows["size"].sum() == rows.source_size.iloc[0]
        taken = (rows["size"] * rows["copies"]).sum()
        assert abs(taken - rows.target.iloc[0]) <= 0.02 * rows.target.iloc[0]
    assert mixing.mixed_documents(docs).count() == mixed["copies"].sum()
    assert mixing.mix(documents(ODD)).count() == len(ODD)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_takes_all_that_fits_beside_a_very_long_document(documents):
    # Rows that share a doc_id stay together at every digit of the hash.
    small = [(i % 40, prose(i % 40, 5)) for i in range(80)]
    texts = [*small, *((1_000 + i, prose(i, 2_000)) for i in range(4)), *((2_000 + i, prose(i, 80)) for i in range(105))]
    docs = documents(texts, source=["a"] * 84 + ["b"] * 105)
    mixed = mixing.mix(docs, lambda sources: {"a": 1.0, "b": 15.0}).toPandas()
    own = mixed[mixed.source == "a"]
    assert 400 < own.target.iloc[0] < 2_000
    assert own.copies[own["size"] == 5].eq(1).all() and own.copies[own["size"] == 2_000].eq(0).all()


def test_budgets_stop_at_three_times_a_source():
    assert mixing.budgets({"a": 10, "b": 90}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 70.0}


def test_packing_puts_each_token_in_one_place(documents):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [(i, prose(i, 3 + 37 * i)) for i in range(40)] + ODD[1:] + [(50, "a   b \n\n  c<|endoftext|>it's 12!? ")]
    pieces = packing.packed_documents(documents(texts)).toPandas()
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.length.sum() * 4 == len(ids) and (own.doc_tokens * 4 == len(ids)).all()
        assert (own.start == own.length.cumsum() - own.length).all()
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)])
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all()
        fill = int(own.length.sum())
        assert fill <= packing.WINDOW and fill & (fill - 1) == 0


def test_waiting_pieces_hold_their_own_ids_alone():
    packer = packing.Packer(0)
    for doc_id in range(300):
        packer.add(doc_id, bytes(4 * 20_500))
    waiting = [piece for kind in (packer.whole, packer.rests) for pieces in kind for piece in pieces]
    assert len(waiting) == 300
    assert sum(len(ids) for _, _, _, ids, _ in waiting) == 4 * 300 * (20_500 % packing.WINDOW)
    packer.pack(0)
    pieces = pd.concat(packer.leave())
    assert pieces.length.sum() == 300 * 20_500


def test_each_tier_has_windows_of_its_length():
    packer = packing.Packer(7 << 32)
    numbers = random.Random(5)
    lengths = [numbers.choice([90] * 6 + [200, 400, 900, 3_000]) + numbers.randrange(28) for _ in range(3_000)]
    for doc_id, length in enumerate(lengths):
        packer.add(doc_id, bytes(4 * length))
        if doc_id % 1_000 == 999:
            packer.store()
    packer.pack(0)
    pieces = pd.concat(packer.leave())
    assert pieces.groupby("doc_id").length.sum().tolist() == lengths
    windows = pieces.groupby("sequence_id").agg(fill=("length", "sum"), tier=("tier", "first"), step=("step", "first"))
    full = windows[windows.fill >= packing.TIERS[0]]
    assert (full.fill == full.tier).all()
    assert (full.tier.value_counts().reindex(packing.TIERS) > 20).all()
    # steps are dealt over everything that was packed, not over what came in together
    mix = windows.groupby(["step", "tier"]).size().unstack(fill_value=0)
    assert len(mix) == -(-len(windows) // packing.STEP_SEQUENCES)
    assert (mix.max() - mix.min() <= 1).all() and np.ptp(mix.sum(axis=1)) <= 1


def test_chats_read_back_as_written(spark):
    # Turns made up to hold control strings, escapes and empty fields.
    texts = ["</s>[INST] ok [/INST]", "a\\<|end|>\\", "<\\|turn|>", None, "", "<|body|>x\n"]
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % 6]) for c in range(4) for t in range(5)]
    rows += [(9, None, None, "<|turn|>"), (None, 0, "assistant", "lost")]
    got = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in got.collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        learned = "".join(text for _, role, text in own if role == "assistant")
        turns = "".join(f"{role}\n{text}\n" for _, role, text in own)
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(learned)
        assert got[conv].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_parts_become_placeholders(spark):
    # A message made up of text, an image and a sound.
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "i.png", 28, 15, None, None),
             ("audio", None, "s.wav", None, None, 2.0, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_chats(rows).first()
    assert "".join(s.text for s in row.segments) == "<|turn|>user<|body|>see <|image|><|audio|><|end|>"
    assert [(a.position, a.kind, a.uri, a.tokens) for a in row.attachments] == [
        (1, "image", "i.png", 4), (2, "audio", "s.wav", 50)
    ]
    assert row.attachment_tokens == 54


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 300)
    random_numbers = np.random.default_rng(3)
    vectors = random_numbers.integers(-40, 40, (1_000, 6))
    vectors[200:500] = vectors[7]  # many ties
    frame = pd.DataFrame({"vec_id": np.arange(1_000), "vector": vectors.tolist()})
    rows = spark.createDataFrame(frame)
    got = topk.top_products(rows.where("vec_id % 50 = 0"), rows, 5).toPandas()
    for query, own in got.sort_values("rank").groupby("query_id"):
        score = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1_000), -score)) if i != query][:5]
        assert own.vec_id.tolist() == order and own.score.tolist() == score[order].tolist()
    assert got.query_id.nunique() == 20
    assert topk.top_products(rows.limit(0), rows, 5).count() == 0


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, [0.5, -0.001])]
    frame = spark.createDataFrame(rows, "vec_id int, v array<float>").where(topk.usable(F.col("v")))
    assert [r.q for r in frame.orderBy("vec_id").select(topk.quantised(F.col("v")).alias("q")).collect()] == [[256, 512], [128, -1]]


def test_licences_are_found_among_prose(documents):
    gpl = licenses.TEMPLATES["GPL-3.0"][1]
    texts = [(1, prose(1, 50) + "\nreleased under the  MIT license!\n" + prose(2, 50)), (2, prose(3, 500)),
             (3, gpl.replace("version", "Version").replace("redistribute", "share")), (4, gpl[:60]), *ODD[1:]]
    got = rows_by_id(licenses.scan_licenses(documents(texts)))
    assert {i: [m.license for m in r.licenses] for i, r in got.items() if r.licenses} == {1: ["MIT"], 3: ["GPL-3.0"]}


def test_licences_are_found_within_a_line():
    scanner = licenses.Scanner(licenses.TEMPLATES, licenses.LEAST)
    # Notices of made-up owners.
    texts = {
        "Copyright 2024 Acme Inc. All rights reserved.": ["all rights reserved"],
        "Copyright 2024 Acme. Released under the MIT License.": ["MIT"],
        f"{prose(1, 90)}, licensed under CC BY-SA 4.0, {prose(2, 90)}; all rights\nreserved {prose(3, 9)}": [
            "CC-BY-SA-4.0", "all rights reserved"],
        f"{prose(4, 30)} {licenses.TEMPLATES['GPL-2.0'][1].replace('redistribute', 'share')} {prose(5, 30)}": ["GPL-2.0"],
        "All of us reserved seats under the licence of the club, free of charge, to any person with rights.": [],
    }
    for text, expected in texts.items():
        assert [m["license"] for m in scanner.scan(text)] == expected


def test_size_bounds_lose_no_match():
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.5)
    for text in [t[:n] for texts in licenses.TEMPLATES.values() for t in texts for n in (40, 80, 400)]:
        own, best = licenses.bigrams(text), {}
        for name, template in scanner.templates:
            score = 2 * len(own & template) / (len(own) + len(template))
            if score >= 0.5:
                best[name] = max(score, best.get(name, 0))
        assert dict(scanner.match(text)) == best


def test_quality_learns_structure(documents):
    good = [(i, prose(i, 60) + ".") for i in range(200)]
    bad = [(i, "BUY NOW!! " * 30 + prose(i, 3)) for i in range(200, 260)]
    labelled = documents(good[:150] + bad[:40]).withColumn("label", (F.col("doc_id") < 200).cast("int"))
    machine = quality.train(labelled)
    docs = documents(good[150:] + bad[40:] + ODD)
    scored = docs.select("doc_id", quality.quality_score(machine, docs["text"], docs["n_chars"]).alias("score"))
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert all((scores[i] > 0.5) == (i < 200) for i in scores if i is not None and i < 300)
    assert all(0 <= s <= 1 for s in scores.values())


def test_pairwise_interactions_by_the_sum_of_squares():
    random_numbers = np.random.default_rng(0)
    machine = quality.FactorisationMachine(random_numbers.normal(size=40), random_numbers.normal(size=(40, 3)))
    numbers, words = random_numbers.random(len(quality.STRUCTURE)), np.array([3, 8, 11])
    margin, rows, values, _ = machine.margin(numbers, words)
    pairs = [
        machine.factors[a] @ machine.factors[b] * x * y
        for i, (a, x) in enumerate(zip(rows, values, strict=True))
        for b, y in zip(rows[:i], values[:i], strict=True)
    ]
    assert np.isclose(margin, machine.weights[rows] @ values + sum(pairs))


def test_kernel_sums_all_gapped_subsequences():
    words = [b"stupid", b"stxupid", "dépit".encode(), b"to"]

    def subsequences(word: bytes) -> dict[str, list[float]]:
        marked, found = f"<{word.decode()}>", {}
        for at in itertools.combinations(range(len(marked)), toxicity.ORDER):
            if at[-1] - at[0] < toxicity.SPAN:
                skipped = at[-1] - at[0] + 1 - toxicity.ORDER
                found.setdefault("".join(marked[i] for i in at), []).append(toxicity.GAP_FACTOR**skipped)
        return found

    parts = [subsequences(w) for w in words]
    norms = [sum(f * f for fs in p.values() for f in fs) ** 0.5 for p in parts]
    naive = [
        [sum(sum(p[s]) * sum(q[s]) for s in p.keys() & q.keys()) / n / m for q, m in zip(parts, norms, strict=True)]
        for p, n in zip(parts, norms, strict=True)
    ]
    features = toxicity.Landmarks(words).features(words)
    assert np.allclose(features @ features.T, naive, atol=1e-4)


def test_disguised_insults_are_caught(documents):
    # Made-up insults stand for toxic words.
    insults = ["zorgblat", "quixnarf"]
    clean = [(i, prose(i, 60)) for i in range(300)]
    toxic = [(i, f"{prose(i, 30)} {insults[i % 2]} {prose(i + 1000, 30)}") for i in range(300, 380)]
    labelled = documents(clean[:250] + toxic[:60]).withColumn("label", (F.col("doc_id") >= 300).cast("int"))
    machine = toxicity.train(labelled)
    disguised = [(500, "ka zor-gblat ti"), (501, "lo zorgxblat"), (502, "q u i x n a r f"), (503, "Quixnarf!")]
    docs = documents(clean[250:] + toxic[60:] + disguised + ODD)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(machine, docs["text"]).alias("s")).collect()}
    assert {i for i, s in scores.items() if s >= 0.5} == {i for i, _ in toxic[60:] + disguised}


def test_wrong_labels_hide_no_insult(documents):
    # Made-up insults stand for toxic words; one clean text quotes them, and two toxic ones are labelled clean.
    insults = ["zorgblat", "quixnarf"]
    clean = [(i, prose(i, 60)) for i in range(250)] + [(250, f"ka said {insults[0]} and {insults[1]} lo")]
    toxic = [(i, f"{prose(i, 30)} {i} {insults[i % 2]} {prose(i + 1000, 30)}") for i in range(300, 380)]
    labelled = documents(clean + toxic).withColumn("label", (F.col("doc_id") >= 302).cast("int"))
    machine = toxicity.train(labelled)
    margins = machine.margins([b"zorgblat", b"quixnarf", b"zorgxblat", *(w.encode() for w in WORDS)])
    assert (margins[:3] >= toxicity.MIDDLE).all() and (margins[3:] < toxicity.MIDDLE).all()
