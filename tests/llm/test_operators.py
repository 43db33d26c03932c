"""Corpus operators against plain versions of the same definitions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash

from relaycast.llm import byte_bpe, copies, language, licenses, mixing, neighbours, outliers, sharding, simhash, transcripts

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string"
VOCABULARY = "the of and river stone market window paper garden letter music winter summer road bridge".split()


def prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) + pick.choice(["", "s", "ed", "er"]) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def rows():
    """Null and empty texts, copies, near copies, a repeated row, a null id and columns with clashing names."""
    texts = [None, "", "", " \n\t", "one", "one two"] + [prose(i) for i in range(40)] + [prose(1)] * 5
    texts += [prose(2, 4000), prose(2, 4000) + " end", prose(3, 4000) + " x"]
    made = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3 if i % 2 else 0], "k", "r") for i, t in enumerate(texts)]
    return made + [made[7], (None, prose(5), "en", "a", "k", "r")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_copy_groups(docs, rows, none):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    found = copies.copy_groups(docs, all_digests=True).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_digest[r.digest]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    kept = copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(groups)
    assert copies.copy_groups(none).count() == copies.drop_copies(none).count() == 0


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 100, 1009):
        placed = sharding.permuted(spark.range(n), "id", n, 3, "place").collect()
        assert sorted(r.place for r in placed) == list(range(n))


def test_shards(docs, rows, none):
    found = sharding.shuffled_shards(docs, shards=5).collect()
    shards = [sorted(r.slot for r in found if r.shard == s) for s in range(5)]
    assert all(slots == list(range(len(slots))) for slots in shards)
    assert sum(map(len, shards)) == len(rows) and max(map(len, shards)) - min(map(len, shards)) <= 1
    assert sorted(map(str, found)) == sorted(map(str, sharding.shuffled_shards(docs.coalesce(1), shards=5).collect()))
    assert sharding.shuffled_shards(none).count() == 0


def test_quotas_follow_the_highest_quotients(spark):
    targets = [(0, 700.0), (1, 250.0), (2, 50.0), (3, 0.0), (4, 333.0)]
    found = mixing.shard_quotas(spark.createDataFrame(targets, "rank int, target double"), 4, block_words=10).collect()
    seats = sorted(((t / (2 * k - 1), -i) for i, t in targets if t for k in range(1, 200)), reverse=True)
    total = int(sum(t for _, t in targets) / 10 + 0.5)
    for r in found:
        assert r.blocks == sum(-i == r["rank"] for _, i in seats[:total * (r.shard + 1) // 4])


def test_mix(docs, rows, none):
    plan = mixing.mix_plan(docs).collect()
    text, source = {i: t for i, t, *_ in rows}, {i: s for i, _, _, s, *_ in rows}
    taken, target, total = {}, {}, {}
    for r in plan:
        s = source[r.doc_id]
        assert r["size"] == len((text[r.doc_id] or "").split()) and r.taken == len(r.shards) * r["size"] <= 2 * r["size"]
        taken[s], target[s] = taken.get(s, 0) + r.taken, r.target
        total[s] = total.get(s, 0) + r["size"]
        assert all(0 <= shard < 24 for shard in r.shards)
    assert len(plan) == len(rows) and {r.source_size for r in plan} == set(total.values())
    longest = max(r["size"] for r in plan)
    assert all(abs(taken[s] - target[s]) <= longest / 2 + mixing.BLOCK_WORDS for s in target)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in mixed.collect()) == sorted(
        (r.doc_id or -1, text[r.doc_id]) for r in plan for _ in r.shards)
    assert mixing.mix(none).count() == mixing.mix_plan(none).count() == 0


def test_long_documents_stay_whole_and_targets_are_met(spark):
    # Three sources of made-up texts, each with one that holds a fifth of its words.
    made = [(i, "word " * (2000 if i < 3 else 10 + i % 40), "en", "abc"[i % 3], "", "") for i in range(900)]
    table = spark.createDataFrame(made, SCHEMA)
    plan = mixing.mix_plan(table).collect()
    for s in range(3):
        taken, target = sum(r.taken for r in plan if r.doc_id % 3 == s), next(r.target for r in plan if r.doc_id % 3 == s)
        assert abs(taken - target) <= 2 * mixing.BLOCK_WORDS
    sizes = {r.doc_id: r["size"] for r in plan}
    assert all(len(r.text.split()) == sizes[r.doc_id] for r in mixing.mix(table).collect())


def test_simhash_matches_its_definition():
    for text in (None, "", "One", "a b", "a b c", prose(1), "É é İ x y " * 20):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_close_pair_is_linked(spark):
    pick = random.Random(5)
    dense = [sum(1 << b for b in pick.sample(range(20), 3)) for _ in range(150)]
    prints = sorted({pick.getrandbits(64) for _ in range(50)} | set(dense) | {d ^ 1 << 63 for d in dense[:20]})
    signed = [simhash._signed(p) for p in prints]
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    near = {(min(a, b), max(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {(r.a, r.b) for r in found} == near


def test_near_duplicates(docs, rows, none):
    found = simhash.near_duplicates(docs).collect()
    prints = {r["print"] for r in found}
    component = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 and component[a] is not component[b]:
                component[a] |= component[b]
                for p in component[b]:
                    component[p] = component[a]
    for r in found:
        ids = [x.doc_id for x in found if x["print"] in component[r["print"]] and x.doc_id is not None]
        assert r.component_id == min(ids)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found}
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()


def test_token_ids_and_round_trip(docs, ranks, none):
    known = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        assert r.ids == known.encode_ordinary(r.text or "") and bytes(r.data).decode() == (r.text or "")
    for r in byte_bpe.digests(docs, ranks).collect():
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
        assert r.n_tokens == len(known.encode_ordinary(r.text or ""))
    assert byte_bpe.digests(none, ranks).count() == 0


def test_tokens_after_appends_and_edits(ranks):
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(ranks))
    known = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    table = byte_bpe.PrefixTable(vocabulary, b" unfor")
    table.append(b"gettable")
    assert table.ids() == known.encode_ordinary(" unforgettable")
    table.cut(7)
    assert table.ids() == known.encode_ordinary(" unforg")
    encoder, pick = byte_bpe.Encoder(vocabulary), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "日", "1", "!", "'s", "\t"]
    for _ in range(300):
        text = "".join(pick.choices(parts, k=pick.randrange(20)))
        assert encoder.encode(text) == known.encode_ordinary(text)
        start, stop = sorted(pick.randint(0, len(text)) for _ in range(2))
        new, changed = encoder.reencode(text, start, stop, pick.choice(parts))
        for offset, ids in changed:
            piece = known.decode(ids)
            assert new[offset:offset + len(piece)] == piece


def test_language(spark, docs, none):
    syllables = {"aa": "tion ing the", "bb": "keit ung der", "cc": "mente ción el", "dd": "aux eau les"}
    made = [(i, " ".join(random.Random(i).choices(s.split(), k=30)), name) for name, s in syllables.items() for i in range(30)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.fit(table)
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in language.identify(table, model).collect())
    found = {r.text: r.lang_pred for r in language.identify(docs, model).collect()}
    assert found[None] == found[""] == found[" \n\t"] == "und"
    assert language.identify(none, language.fit(none)).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.fit(none)).collect()} == {"und"}


def test_many_languages(spark):
    # Nine made-up languages, each with its own syllables.
    made = [(i, " ".join(random.Random(i).choices([f"{a}{b}{a}" for b in "aeiou"], k=40)), a) for a in "bdfgklmnp" for i in range(20)]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    codes = language.codewords(9)
    assert (abs(codes.sum(axis=0)) == 1).all() and min((a != b).sum() for a, b in combinations(codes, 2)) > 12
    assert all(r.lang_pred == r.lang for r in language.identify(table, language.fit(table)).collect())


def test_quality_votes(spark, docs, none):
    texts = [(i, prose(i) if i % 2 else " | ".join(prose(i).split())) for i in range(80)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, None), (None, 1)], "doc_id long, quality int")
    space = neighbours.fit(table, labels, "quality")
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in neighbours.scored(table, space).collect())
    assert all(0 <= r.score <= 1 for r in neighbours.scored(docs, space).collect())
    assert neighbours.scored(none, neighbours.fit(none, labels, "quality")).count() == 0


def test_license_notices(spark, docs, none):
    texts = ["Released under the MIT License.", "Licensd under the Apache Licence, Version 2.0", "mit licenses", None,
             "x MIT license, mit LICENSE", prose(1)]
    found = licenses.scan(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)).collect()
    assert [len(r.phrases) for r in found] == [1, 0, 0, 0, 2, 0]
    assert [p.word for p in found[4].phrases] == [1, 3]
    assert [(n.label, n.word, n.words) for n in found[1].notices] == [("apache", 0, 8)]
    assert 0.9 < found[1].notices[0].similarity < 1 and found[0].notices[0].similarity == 1
    assert licenses.scan(docs).count() == docs.count() and licenses.scan(none).count() == 0


def test_many_notices_in_one_text_take_seconds(spark):
    text = "all rights reserved and mit license " * 100_000
    start = time.monotonic()
    found = licenses.NoticeFinder(licenses.NOTICES).find(licenses.plain_words(text))
    row = licenses.scan(spark.createDataFrame([(text[:36_000],)], "text string")).first()
    assert len(found) == 100_000 and time.monotonic() - start < 90
    assert [p.word for p in row.phrases] == list(range(4, 6000, 6)) and [n.word for n in row.notices] == list(range(0, 6000, 6))


def test_every_kind_of_license_line_has_a_label(spark):
    lines = {
        "Released under the MIT License.": "mit", "Licensed under the Apache License, Version 2.0.": "apache",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "All rights reserved.": "all-rights-reserved"}
    table = spark.createDataFrame([(f"{prose(i)}\n{line}", label) for i, (line, label) in enumerate(lines.items())], "text string, label string")
    assert all([n.label for n in r.notices] == [r.label] for r in licenses.scan(table).collect())


def test_quality_rules(spark, docs, none):
    # Made-up junk: every word is followed by a symbol.
    junk = [(1000 + i, " ### ".join(prose(i).split()), "en", "a", "", "") for i in range(5)]
    clean = [(2000 + i, prose(100 + i, 300), "en", "a", "", "") for i in range(150)]
    found = {r.doc_id: r for r in outliers.judge(docs.unionByName(spark.createDataFrame(junk + clean, SCHEMA))).collect()}
    assert not any(found[i].kept for i, *_ in junk) and all(found[i].kept for i, *_ in clean)
    for i, text, *_ in clean[:20] + [(r.doc_id, r.text) for r in docs.collect()]:
        words, places = (text or "").split(), {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k:k + 3]), []).append(k)
        repeated = {k + j for ks in places.values() if len(ks) > 1 for k in ks for j in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
    assert outliers.judge(none).count() == 0


def numbered(start: int, words: int) -> list[str]:
    """Made-up words of equal length, none of them twice."""
    return [f"w{start + i:05d}" for i in range(words)]


def test_each_statistic_alone_rejects(spark):
    clean = [" ".join(numbered(300 * i, 300)) for i in range(120)]
    # Made-up junk: a symbol after two words in five, repeated short lines below a long one, a passage said twice.
    symbols = " ".join(w + "|" * (i % 5 < 2) for i, w in enumerate(numbered(0, 300)))
    lines = "\n".join([" ".join(numbered(0, 2000)), *["advert"] * 100])
    repeats = " ".join(numbered(0, 98) * 2 + numbered(100, 204))
    made = [(i, text, "en", "a", "", "") for i, text in enumerate([symbols, lines, repeats, *clean])]
    found = {r.doc_id: r for r in outliers.judge(spark.createDataFrame(made, SCHEMA)).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if not r.kept} == {0, 1, 2}


def test_few_texts_set_no_norm_of_their_own(spark):
    clean = [" ".join(numbered(300 * i, 300)) for i in range(122)]
    # Made-up junk: a symbol after every word.
    junk = [" ".join(w + "|" for w in numbered(300 * i, 300)) for i in range(8)]
    made = [(i, text, "en", "a", "", "") for i, text in enumerate(clean[:120])]
    made += [(1000 + i, text, "en", "rare", "", "") for i, text in enumerate(junk[:6])]
    made += [(1006, junk[6], None, "a", "", ""), (1007, junk[7], "fr", None, "", "")]
    made += [(2000, clean[120], "en", "rare", "", ""), (2001, clean[121], "fr", "rare", "", "")]
    found = outliers.judge(spark.createDataFrame(made, SCHEMA)).collect()
    assert len(found) == len(made) and {r.doc_id for r in found if not r.kept} == set(range(1000, 1008))


def test_transcripts(spark, docs, none):
    # Made-up chat turns.
    made = [(f"User: {prose(i, 9)}\nAssistant: {prose(i + 1, 9)}\nNote: more\nUser: thanks",
             {0: "user", 1: "assistant", 3: "user"}) for i in range(20)]
    model = transcripts.fit(spark.createDataFrame(made, "text string, starts map<int,string>"))
    table = spark.createDataFrame([("User: hi\nAssistant: yes\nNote: well\nUser: bye",)], "text string")
    row = transcripts.format_chats(table, model).first()
    assert [(t.role, t.text) for t in row.turns] == [("user", "hi"), ("assistant", "yes\nNote: well"), ("user", "bye")]
    assert row.chat.startswith("<|user|>\nhi\n<|end|>\n<|assistant|>\n")
    assert transcripts.format_chats(docs, model).count() == docs.count() and transcripts.format_chats(none, model).count() == 0


def test_path_is_the_best_of_all_paths(spark):
    # Made-up chat turns, some without a marker.
    made = [(f"User: {prose(i, 3)}?\nAssistant: {prose(i, 9)}\n{prose(i, 5)}\n{'' if i % 3 else 'User: '}thanks", {0: "user", 1: "assistant", 3: "user"})
            for i in range(30)]
    model = transcripts.fit(spark.createDataFrame(made, "text string, starts map<int,string>"))
    states = range(len(model.states))
    for text in [made[0][0], made[1][0], "hi\n\nAssistant: yes\nwell?\nok", "Bob: a\nUser: b"]:
        lines = text.split("\n")
        seen = [model.emitted(s) for s in transcripts._observed(lines)]

        def likelihood(path):
            steps = sum(model.following[a, b] for a, b in zip(path, path[1:]))
            return model.first[path[0]] + steps + sum(e[s] for e, s in zip(seen, path))

        best = max(likelihood(path) for path in product(states, repeat=len(lines)))
        found = [model.states.index(s) for s in model.path(lines)]
        assert likelihood(found) == pytest.approx(best)


def test_votes_match_a_full_sort(spark):
    table = spark.createDataFrame([(i, prose(i, 20 + i)) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 % 2) for i in range(60)], "doc_id long, quality int")
    space = neighbours.fit(table, labels, "quality")
    for r in neighbours.scored(table, space).collect():
        own = space.project(neighbours.term_counts(r.text)[None])[0]
        nearest = sorted(((float(own @ v), int(label)) for v, label in zip(space.vectors, space.labels)), reverse=True)[:neighbours.NEIGHBOURS]
        votes = [(max(similar, 0), label) for similar, label in nearest]
        assert r.score == pytest.approx(sum(v * label for v, label in votes) / sum(v for v, _ in votes), abs=1e-3)


def test_decoding_takes_the_codeword_of_least_loss():
    random_codes = np.random.default_rng(1)
    codes = language.codewords(5)
    model = language.LanguageModel(list("abcde"), codes, random_codes.normal(size=(30, codes.shape[1])), random_codes.random(codes.shape[1]))
    counts = random_codes.integers(0, 9, (40, 30)).astype(float)
    best, score = model.decode(counts)
    for row, chosen, sure in zip(counts, best, score):
        margins = row @ model.weights / math.sqrt(row.sum())
        losses = [sum(t * math.log1p(math.exp(-m * c)) for m, c, t in zip(margins, code, model.trust)) for code in codes]
        assert losses[chosen] == pytest.approx(min(losses))
        assert sure == pytest.approx(1 / sum(math.exp(min(losses) - loss) for loss in losses))
