"""Operators on documents against plain Python, on small made-up rows with odd ones."""

import math
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spreadwatch.llm import clusters, jaccard, mixing, packing, personal_data, quality, repeats, sequence_files, sharding
from spreadwatch.llm.tokens import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, bucket long, _order string"


def _texts():
    r = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    base = [" ".join(r.choices(words, k=n)) for n in (30, 60, 90, 300, 3000)]
    passage = " ".join(r.choices(words, k=60))
    near = []
    for text in base * 4:
        cut = text.split(" ")
        cut[r.randrange(len(cut))] = "changed"
        near.append(" ".join(cut))
    shared = [f"{' '.join(r.choices(words, k=25))}\n{passage} {' '.join(r.choices(words, k=9))}" for _ in range(6)]
    odd = [None, "", " \n\t", "one", "One", "a b c d", "same " * 200, "x" * 5000, "É é 😀 <|endoftext|> It's, 3."]
    return base + near + base[:2] + shared + odd


@pytest.fixture(scope="module")
def documents(spark):
    # The last two columns have names that the operators use themselves.
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 4}", k, "x") for k, t in enumerate(_texts())]
    rows.append((None, "no id here", "s1", None, None))
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def _ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(documents):
    rows = packing.pack(packing.token_pieces(documents, tokenizer_path(), 256), 256).collect()
    places, texts = defaultdict(list), defaultdict(dict)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id][r.piece] = bytes(r.token_ids)
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256
    for k, text in enumerate(_texts()):
        joined = b"".join(texts[k][p] for p in sorted(texts[k]))
        assert joined == np.array([*_ids(text), 0], "<u4").tobytes()
    assert len(places) <= sum(n for _, n in packing.best_fit(Counter(r.length for r in rows), 256))


@pytest.mark.parametrize("seed", range(30))
def test_planned_sequences_hold_exactly_the_pieces(seed):
    r = random.Random(seed)
    capacity = r.choice([10, 50, 2048])
    counts = Counter(r.randint(1, r.choice([capacity, capacity // 4 + 1])) for _ in range(r.choice([1, 40, 2000])))
    plan, placed = packing.plan_sequences(counts, capacity, 500), Counter()
    for filling, copies in plan:
        assert sum(a * n for a, n in filling) <= capacity
        placed.update({a: n * copies for a, n in filling})
    assert placed == counts
    assert sum(n for _, n in plan) <= sum(n for _, n in packing.best_fit(counts, capacity))


def test_quality_measures(documents):
    found = _by_id(quality.quality_measures(documents))
    for k, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    assert found[3].kept and not found[len(_texts()) - 3].kept
    assert quality.keep_good(documents).columns == documents.columns


def test_longest_repeats_by_brute_force():
    r = random.Random(1)
    for n in (0, 1, 2, 30, 80):
        words = np.array([r.randrange(3) for _ in range(n)], np.uint64)
        same = lambda i, j: next((k for k in range(n) if max(i, j) + k >= n or words[i + k] != words[j + k]), 0)
        assert quality.longest_repeats(words).tolist() == [max((same(i, j) for j in range(n) if j != i), default=0) for i in range(n)]


def test_near_duplicate_classes(documents):
    sets = {}
    for k, text in enumerate(_texts()):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {k: k for k in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = _by_id(jaccard.near_duplicates(documents))
    assert {k: found[k].component_id for k in sets} == component
    assert found[None].component_id is None
    kept = jaccard.keep_one_per_group(documents)
    assert {r.doc_id for r in kept.collect()} == {k for k in sets if component[k] == k} | {None}


def test_small_similar_sets_always_share_enough_signatures():
    random = np.random.default_rng(2)
    for n in (5, 6, 9):
        for features in random.integers(1 << 63, size=(2000, n + 1), dtype=np.uint64):
            other = features[1:n] if n < 9 else features[1:]
            a, b = (jaccard.signatures(np.sort(x), 0.8) for x in (features[:n], other))
            assert len(np.intersect1d(a, b)) >= jaccard.SHARED


def test_similar_texts_are_found_among_many_that_share_a_template(spark):
    """Half of every text is one template; 700 made-up pairs are similar, all other texts are not."""
    r = random.Random(8)
    words = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    template, texts = words(150), []
    for k in range(1300):
        own = words(150)
        texts.append(template + own)
        if k >= 600:
            # Six changes, five words or more apart, leave a similarity of 0.81.
            changed = [w if i % 25 != 12 else "changed" for i, w in enumerate(own)]
            texts.append(template + changed)
    df = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in jaccard.near_duplicates(df).collect()}
    assert found == {k: k if k < 600 else k - k % 2 for k in range(2000)}


def test_similar_sets_are_candidates_however_many_share_their_signatures(spark):
    """Each of 20 signatures that the last two sets share is also held by 20 sets of its own."""
    random = np.random.default_rng(4)
    sketch = lambda n: random.integers(1 << 32, size=n, dtype=np.uint32)
    common = sketch(100)
    rows = [(k, [k // 20], sketch(128).tobytes()) for k in range(400)]
    rows += [(k, list(range(20)), np.concatenate([common, sketch(28)]).tobytes()) for k in (400, 401)]
    sets = spark.createDataFrame(rows, "id long, signatures array<long>, sketch binary")
    assert {(r.id, r.component) for r in jaccard._candidate_groups(sets).collect()} == {(400, 400), (401, 400)}


def test_links_of_a_group_compared_in_blocks_grow_with_its_members(spark):
    """Every member is tied to the first of each of 20 blocks, and two ids stand apart."""
    ties = [(member, first) for member in range(20, 1000) for first in range(20)] + [(2000, 2001), (2001, 2001)]
    links = spark.createDataFrame(ties, "a long, b long")
    assert clusters.fewer_links(links).count() < 1100
    found = {r.id: r.component for r in clusters.connected_components(links).collect()}
    assert found == {k: 0 for k in range(1000)} | {2000: 2000, 2001: 2000}


def test_components_of_a_long_chain_take_few_stages(spark):
    """Every stage writes files for each of its tasks, so many short ones fill the disk."""
    ids = random.Random(3).sample(range(100), 100)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    spark.sparkContext.setJobGroup("chain", "components of a chain")
    found = {r.id: r.component for r in clusters.connected_components(links).collect()}
    status = spark.sparkContext.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup("chain") for stage in status.getJobInfo(job).stageIds}
    ran = [stage for stage in stages if (info := status.getStageInfo(stage)) and info.numCompletedTasks]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == dict.fromkeys(range(100), 0)
    assert len(ran) <= 80


def test_joins_of_near_duplicates_do_not_broadcast(spark):
    groups = spark.createDataFrame([(k, k % 3) for k in range(9)], "id long, component long")
    documents = spark.createDataFrame([(k, "a made-up text of some words") for k in range(9)], "doc_id long, text string")
    for df in (clusters.with_blocks(groups, "component", "id"), jaccard.near_duplicates(documents)):
        assert "Broadcast" not in df._jdf.queryExecution().toString()


def test_repeated_passages(documents):
    seen, found = set(), _by_id(repeats.without_repeats(documents))
    for k, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        assert found[k].kept == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert found[None].n_removed == 0


def test_sequence_files_round_trip(documents, scratch_dir):
    manifest = sequence_files.write_sequences(documents, scratch_dir, tokenizer_path(), length=64)
    found, start = _by_id(sequence_files.read_documents(manifest)), len(_ids("no id here")) + 1
    for k, text in enumerate(_texts()):
        ids = np.array([*_ids(text), 2], "<u4")
        assert (found[k].start, bytes(found[k].token_ids)) == (start, ids.tobytes())
        start += len(ids)
    first = sequence_files.SequenceFile(manifest.orderBy("part").first().file)
    assert len(first.ids(0)) == len(first.mask(0)) == 64


def test_adding_a_shard_only_moves_rows_into_it(spark):
    rows = sharding.assign_shards(spark.range(3000).withColumnRenamed("id", "key"), "key", 7).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {7} and 250 < len(moved) < 500
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 330 < len(slots) < 530


def test_given_columns_stay_whatever_their_names(spark):
    columns = "doc_id long, piece int, length long, _order long, _rank long, _value long, _place string, row string"
    rows = [(k % 40, 0, 5, k, -k, k + 1, "p", "r") for k in range(80)]
    df = spark.createDataFrame(rows, columns)
    for found in (sharding.assign_shards(df, "doc_id", 5), packing.pack(df, 10)):
        assert sorted(tuple(r) for r in found.select(*df.columns).collect()) == sorted(rows)


def test_copies_of_a_document_are_packed_apart(spark):
    pieces = spark.createDataFrame([(k % 500, 0, 5) for k in range(1000)], "doc_id long, piece int, length long")
    sequences = defaultdict(list)
    for r in packing.pack(pieces, 10).collect():
        sequences[r.sequence_id].append(r.doc_id)
    assert len(sequences) == 500 and sum(a == b for a, b in sequences.values()) < 10


def _jump(key_hashes, shards):
    """The shard of a key by adding one shard after another."""
    place = 0
    while True:
        target = math.floor((place + 1) / key_hashes(place))
        if target >= shards:
            return place
        place = target


def test_shards_follow_jump_hashing(spark):
    df = spark.range(300).withColumnRenamed("id", "key")
    draws = df.select("key", F.transform(F.sequence(F.lit(0), F.lit(12)), lambda b: (F.shiftrightunsigned(F.xxhash64("key", b.cast("long")), 11) + 1) / F.lit(float(1 << 53))).alias("u"))
    uniform = {r.key: r.u for r in draws.collect()}
    for r in sharding.assign_shards(df, "key", 12).collect():
        assert (r.shard, r.grown_shard) == tuple(_jump(uniform[r.key].__getitem__, n) for n in (12, 13))


FORMS = {  # by kind: pattern and the check that a match must pass
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub(r"\D", "", m)) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


def _luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_known_forms_match_plain_patterns(spark):
    # Made-up fragments of addresses and numbers, joined at random.
    r, parts = random.Random(6), ["a.b", "@", "x-y.org", ".", " ", "10.0.0.1", "256", "4111 1111 1111 1111", "4111-1111", "+1 (415) 555-0133", "+", "é", "7", "😀"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for row in df.select("text", personal_data.known_forms(F.col("text")).alias("spans")).collect():
        expected = [
            (kind, m.start(), m.end()) for kind, (form, passes) in FORMS.items() for m in re.finditer(form, row.text) if passes(m[0])
        ]
        assert [(s.kind, s.start, s.end) for s in row.spans] == expected, row.text


def test_every_source_gives_near_its_target(spark):
    r = random.Random(9)
    rows = [(k, "w " * r.randint(0, 60), r.choice(["a", "a", "a", "b", "c", "d", None])) for k in range(3000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(path := f"{tempfile.mkdtemp()}/documents.parquet")
    taken, found = Counter(), mixing.source_mix(spark, path.rsplit("/", 1)[0]).collect()
    for row in found:
        assert row.size == len(rows[row.doc_id][1].split()) and row.taken in (0, row.size, 2 * row.size)
        taken[rows[row.doc_id][2]] += row.taken
    targets = {rows[row.doc_id][2]: row.target for row in found}
    assert all(abs(taken[s] - target) <= 60 for s, target in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in found))


def test_targets_share_what_capped_sources_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 10)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, [3, 1, 2], 1.5, 2).collect()}
    # 3165 words in all: a and the null source are capped at 200 and 20, b and c share 2945 as 1 to 2.
    assert found == {"a": 200.0, None: 20.0, "b": pytest.approx(2945 / 3), "c": pytest.approx(2945 * 2 / 3)}


def test_the_mix_repeats_rows_at_most_twice(documents):
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) == 2


def test_personal_data_and_its_context(spark):
    # Made-up personal data for the test.
    texts = [f"call passport: u{i}@mail.example now" for i in range(9)]
    texts += ["her passport: QX778812 was", "and QX778812 again", "room 55443322", None, "", "é 😀 +1 (415) 555-0133, 10.0.0.256 10.0.0.25"]
    texts += ["4111 1111 1111 1111!", "4111 1111 1111 1112!"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(df).collect()}
    assert [clean[k] for k in range(8, len(texts))] == [
        "call passport: [EMAIL] now", "her passport: [ID] was", "and [ID] again", "room 55443322", None, "",
        "é 😀 [PHONE], 10.0.0.256 [IP]", "[CARD]!", "4111 1111 1111 1112!",
    ]


def test_a_chain_of_contexts_is_followed_to_its_end(spark):
    # Made-up personal data: each context shares its first five values with the one before.
    kinds = [[f"u{i}@mail.example" for i in range(5)], *([f"{k}{k}100{i}" for i in range(5)] for k in "ABC")]
    chain = zip(["passport", "account", "ticket"], kinds, kinds[1:])
    texts = [f"her {cue} {value} was" for cue, first, second in chain for value in first + second]
    df = spark.createDataFrame(list(enumerate([*texts, "room DD1001 is"])), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact(df).orderBy("doc_id").collect()]
    assert [t.split()[2] for t in clean[:-1]] == ["[EMAIL]"] * 5 + ["[ID]"] * 25 and clean[-1] == "room DD1001 is"


def test_empty_tables(spark, scratch_dir):
    empty = spark.createDataFrame([], COLUMNS)
    assert packing.pack(packing.token_pieces(empty, tokenizer_path())).count() == 0
    for operator in (jaccard.near_duplicates, repeats.without_repeats, quality.quality_measures, personal_data.redact, mixing.mix_sources):
        assert operator(empty).count() == 0
    assert sequence_files.read_documents(sequence_files.write_sequences(empty, scratch_dir, tokenizer_path())).count() == 0
    assert sharding.assign_shards(empty, "doc_id", 3).count() == 0


def test_spans_apart_from_known_ones_match_all_pairs(spark):
    random.seed(8)

    def spans(kind, count, longest):
        starts = [random.randrange(count * 6) for _ in range(count)]
        return [(kind, start, start + random.randint(1, longest), str(n), "") for n, start in enumerate(starts)]

    sizes = [(0, 0), (0, 3), (3, 0), (1, 1), (40, 40), (127, 128), (300, 700)]
    rows = [(spans("email", known, 9), spans("id", others, 5)) for known, others in sizes]
    df = spark.createDataFrame(rows, f"known array<{personal_data.SPAN}>, others array<{personal_data.SPAN}>")
    for row in df.withColumn("apart", personal_data.apart(F.col("others"), F.col("known"))).collect():
        free = [o for o in row.others if not any(k.start < o.end and o.start < k.end for k in row.known)]
        assert sorted(row.apart) == sorted(free)


def test_a_long_text_full_of_personal_data(spark):
    # Made-up addresses, a megabyte of them; characters beyond 16 bits count once.
    text = " ".join(f"mail: user{i}@example.com 𝒳 card AB{i:05d}" for i in range(25_000))
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    spans = df.select(F.explode(personal_data.known_forms(F.col("text"))).alias("s")).select("s.*").collect()
    assert len(spans) == 25_000 and all(text[s.start:s.end] == s.value for s in spans)
    clean = {r.doc_id: r.text for r in personal_data.redact(df).collect()}
    assert clean[2] is None and clean[3] == ""
    assert clean[1].count("mail: [EMAIL] 𝒳 card ") == 25_000 and "@" not in clean[1]
