"""Each operator against a plain version of its rule, on small rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tankwatch.llm import byte_trie, decontamination, language_id, language_model, personal_data
from tankwatch.llm import simhash, token_counts, toxicity, url_rules, vector_search, word_bpe

WORDS = "the quick brown fox jumps over a lazy dog near the river bank while rain falls on old stones".split()
TEXTS = [None, "", "  \n", "Hello", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS * 400), "12 %% 34"]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with a repeated row, a NULL id and columns named like the operators' own."""
    rows = [(i, t, "en", "x", 0.5) for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, "no id here", "en", "x", 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string, score double")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_url_rules_follow_the_longest_fitting_rule(spark):
    urls = {
        None: (None, "allow"),
        "no address": (None, "allow"),
        "http://Example.com/en/x?y": ("example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://a.org/x.net/es/": (None, "allow"),
        "http://a.b.net/es/1": ("net/es/", "block"),
        "http://example.com": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_rules.filter_urls(pages).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == list(urls.values())
    assert url_rules.filter_urls(pages.limit(0)).count() == 0


def test_encoding_equals_the_tokenizer_library(documents, nothing):
    from tokenizers import Tokenizer

    definition = word_bpe.tokenizer_file(word_bpe.WORD_BPE)
    library = Tokenizer.from_str(definition)
    found = word_bpe.encode_texts(documents, definition, decoded=True).collect()
    assert len(found) == documents.count()
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    encoder = word_bpe.TextEncoder(definition)
    for text in ("aaaaaaa abab", "x<|endoftext|>y", "İstanbul ΑΣ ﬁ 日本語 🙂", "it's 1234\tend now"):
        ids = np.frombuffer(b"".join(encoder[p] for p in text.split(" ")), np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
    assert word_bpe.encode_texts(nothing, definition).count() == 0


def test_token_counts_are_kept_and_used_again(spark, documents, tmp_path):
    definition, cache = word_bpe.tokenizer_file(word_bpe.WORD_BPE), str(tmp_path / "cache")
    encoded = word_bpe.encode_texts(documents, definition).collect()
    expected = sorted((str(r.doc_id), len(r.ids)) for r in encoded)
    for _ in range(2):
        found = token_counts.count_tokens(documents, definition, cache).collect()
        assert sorted((str(r.doc_id), r.n_tokens) for r in found) == expected
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count()
    named = documents.withColumn("content", F.lit("mine"))
    assert {r.content for r in token_counts.count_tokens(named, definition, cache).collect()} == {"mine"}


@pytest.mark.parametrize("crowded", [1000, 2])
def test_near_fingerprints_are_linked_exactly(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(1)
    prints = {int(x) for x in rng.integers(-(2**63), 2**63 - 1, 20)}
    for x in list(prints):
        for bits in ([1], [63], [5, 40], [0, 1], [2, 3, 4]):
            prints.add(int(np.int64(x) ^ np.bitwise_or.reduce(np.int64(1) << np.array(bits, np.int64))))
    rows = list(enumerate(sorted(prints)))
    near = {(i, j) for (i, x), (j, y) in combinations(rows, 2) if bin((x ^ y) % 2**64).count("1") <= 2}
    links = simhash.near_links(spark.createDataFrame(rows, "id long, simhash long"), 2).collect()
    found = {(min(r), max(r)) for r in links}
    assert found <= near if crowded == 2 else found == near

    def groups(pairs):
        root = {i: i for i, _ in rows}
        for _ in rows:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups(found) == groups(near)


def test_variants_of_fingerprints_are_not_broadcast(spark, capsys):
    simhash.near_links(spark.range(9).selectExpr("id", "5 * id AS simhash")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_of_odd_rows(documents, nothing):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(documents).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[5] == 4 and found[3] == 3
    kept = simhash.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns and {0, 3, 4} <= {r.doc_id for r in kept.collect()}
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_unrelated_documents_without_an_id_all_stay(spark):
    texts = [" ".join(WORDS), " ".join(WORDS[::-1]), "a third text", "a third text", "has an id"]
    rows = [(None, t) for t in texts] + [(7, "has an id"), (8, "also has one")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, t) for t in texts[:3]] + rows[-2:])


def test_benchmark_items_are_found_inside_long_texts(spark, documents, nothing):
    item, other = " ".join(WORDS), "none of these words stand together in any text at all here"
    items = spark.createDataFrame([(1, item.upper()), (2, other), (3, "too short"), (4, None)], "item_id long, text string")
    for block in (10, 10**9):
        found = decontamination.find_contained(documents, items, block_bytes=block).collect()
        assert {r.doc_id for r in found if [c.item_id for c in r.contained] == [1]} == {4, 5, 6}
    named = documents.withColumn("contained", F.lit("mine"))
    kept = decontamination.drop_contaminated(named, items)
    assert kept.count() == 6 and {r.contained for r in kept.collect()} == {"mine"}
    assert decontamination.find_contained(nothing, items).count() == 0


def test_contained_items_equal_a_plain_search(spark):
    rng = random.Random(4)
    letters = "abcdefghijklmnop"
    texts = [" ".join(rng.choices(letters, k=rng.choice([0, 3, 40, 900]))) for _ in range(60)]
    wanted = [" ".join(rng.choices(letters, k=n)) for n in (1, 2, 2, 3, 4)]
    for n in (5, 9, 40):
        words = texts[rng.choice([i for i, t in enumerate(texts) if len(t) > 1000])].split()[7 : 7 + n]
        wanted += [" ".join(words), " ".join([*words[:-1], "zz"])]

    def shingles(text, size):
        words = text.split()
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    expected = set()
    for item_id, item in enumerate(wanted):
        size = min(5, len(item.split()))
        own = shingles(item, size)
        shares = ((doc_id, len(own & shingles(text, size)) / len(own)) for doc_id, text in enumerate(texts))
        expected |= {(doc_id, item_id) for doc_id, share in shares if share >= 0.8}
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(wanted)), "item_id long, text string")
    for block in (30, 10**9):
        found = decontamination.find_contained(documents, items, block_bytes=block)
        assert {(r.doc_id, c.item_id) for r in found.collect() for c in r.contained} == expected


def test_personal_data_spans_and_redaction(documents, nothing):
    model = personal_data.fit_span_model(documents)  # nothing to learn from: strict spans only
    # Made-up contact data.
    text = "é a.b@c.de, 10.0.0.1 or 4111 1111 1111 1111, +1 (415) 555-0100 not 999.1.1.1 or 4111 1111 1111 1112"
    found = model.find(text)
    assert [(k, text[s:e]) for k, s, e, _ in found] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-0100")]
    assert personal_data.redact(text, found).startswith("é [EMAIL], [IP] or [CARD], [PHONE] not 999")
    assert personal_data.redact_personal_data(documents, model).count() == documents.count()
    assert personal_data.find_personal_data(nothing, model).count() == 0


def test_further_addresses_and_national_numbers_are_found(spark):
    # Made-up contact data.
    lessons = [f"Ask ann.lee{i}@site{i}.org or call +33 1 42 68 {i:02} 10 not +12 34, we met at noon" for i in range(10, 70)]
    model = personal_data.fit_span_model(spark.createDataFrame(list(enumerate(lessons)), "doc_id long, text string"))
    for span in ("jane.doe @ example.com", "jane.doe at example.com", "jane (at) example (dot) com",
                 "01 42 68 53 00", "030 1234567", "612 34 56 78"):
        text = f"Reach us: {span}. Then wait"
        assert [text[s:e] for _, s, e, _ in model.find(text)] == [span]
    assert model.find("We met at noon. Then we looked at example.com") == []


def test_a_kind_that_is_rare_in_a_large_table_is_learned(spark):
    # Made-up phone numbers, in one text of 8000.
    text = F.when(F.col("id") % 8000 == 7, "call +33 1 42 68 53 00").otherwise("not +12 34 but 10.0.0.1")
    model = personal_data.fit_span_model(spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert [k for k, *_ in model.find("call 01 42 68 53 00")] == ["phone"]


def test_word_scores_equal_their_formula(documents, nothing):
    found = language_model.score_texts(documents, F.lit(True)).collect()
    counts = Counter(w for r in documents.collect() for w in language_model.words_of(r.text))
    scale = math.log10(counts.total() + 0.5 * (len(counts) + 1))
    expected = sorted(
        round(sum(math.log10(counts[w] + 0.5) - scale for w in language_model.words_of(r.text)), 6) for r in documents.collect())
    assert sorted(round(r.base_score, 6) for r in found) == expected
    assert all(r.n_known == r.n_tokens and r.train_tokens == counts.total() and r.score < 0 for r in found)
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0
    assert language_model.score_texts(documents, F.lit(False)).where("n_known = 0").count() == documents.count()


def test_rare_words_score_as_frequent_ones_do(documents, monkeypatch):
    def scores():
        found = language_model.score_texts(documents, F.col("doc_id") < 5).collect()
        return sorted((r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in found)

    whole = scores()
    monkeypatch.setattr(language_model.frequent_words, "__defaults__", (2,))
    monkeypatch.setattr(language_model, "MAX_FREQUENT_GRAMS", 2)
    assert scores() == whole


def test_byte_model_equals_a_plain_search_of_contexts(spark):
    taught = {"banana": 3, "a bandana band": 1, "band  a banana": 2, "": 4, "é": 1}
    followed = {}  # context -> how often each byte came next
    for text, n in taught.items():
        for gram in byte_trie.grams_of(language_model.words_of(text)).tolist():
            spelled = gram.to_bytes(byte_trie.ORDER + 1, "big")
            for k in range(byte_trie.ORDER + 1):
                followed.setdefault(spelled[byte_trie.ORDER - k : -1], Counter())[spelled[-1]] += n

    def plain(text):
        total = 0.0
        for gram in byte_trie.grams_of(language_model.words_of(text)).tolist():
            *context, byte = gram.to_bytes(byte_trie.ORDER + 1, "big")
            excluded = set()
            for k in range(byte_trie.ORDER, -1, -1):
                counts = followed.get(bytes(context[len(context) - k :]), {})
                left = {b: n for b, n in counts.items() if b not in excluded}
                if byte in left:
                    total += math.log10((left[byte] - 0.5) / sum(left.values()))
                    break
                if left:
                    total += math.log10(0.5 * len(left) / sum(left.values()))
                excluded |= set(counts)
            else:
                total -= math.log10(256 - len(excluded))
        return total

    texts = [*taught, "ban", "xyz", "nab band", "a" * 3000, "ÿ"]
    rows = [(text, n > 0) for text in texts for n in [taught.get(text, 0)] for _ in range(max(n, 1))]
    found = language_model.score_texts(spark.createDataFrame(rows, "text string, teaches boolean").withColumn(
        "id", F.col("text")), F.col("teaches")).collect()
    assert {r.id: round(r.score, 6) for r in found} == {text: round(plain(text), 6) for text in texts}


def test_the_order_of_words_changes_a_score(spark):
    rows = [(0, " ".join(WORDS)), (1, " ".join(WORDS[::-1]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(texts, F.col("doc_id") == 0).collect()}
    assert found[0].score > found[1].score + 1 and math.isclose(found[0].base_score, found[1].base_score)


def test_languages_and_toxicity_on_held_out_texts(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in language_id.predict_languages(spark, tables).collect() if r.held_out]
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in found]) > 0.98
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    judged = [(toxic[r.doc_id], r.predicted) for r in toxicity.judge_toxicity(spark, tables).collect()
              if r.held_out and r.doc_id in toxic]
    assert np.mean([p for t, p in judged if t]) > 0.85 and np.mean([p for t, p in judged if not t]) < 0.03


def test_texts_without_letters_or_lessons_are_undetermined(documents, nothing):
    model = language_id.fit_language_model(documents)
    found = {r.doc_id: r.lang_pred for r in language_id.identify_language(documents, model).collect()}
    assert [found[i] for i in (0, 1, 2, 7)] == ["und"] * 4 and found[4] == "en"
    assert language_id.fit_language_model(nothing).predict("word") == ("und", 0.0)


def test_context_changes_the_weight_of_an_insult():
    scorer = toxicity.ClauseScorer({"fool": 1.0}, {})  # made-up phrases
    weight = {t: scorer.features(t)[1] for t in ("a fool", "you fool", "not a fool", "he said a fool", "a fox")}
    assert weight["you fool"] > weight["a fool"] > weight["he said a fool"] > weight["not a fool"] > weight["a fox"] == 0


def test_threats_and_insults_count_by_their_whole_clause():
    scorer = toxicity.ClauseScorer({"fool": 1.0}, {})  # made-up phrases
    weight = lambda text: scorer.features(text)[1]
    for threat in (
        "I will kill you", "I am killing you", "they will hurt you", "If you stay I’ll kill you", "je te tue",
        "je vais te tuer", "ich töte dich", "ich werde dich töten", "te mato", "te voy a matar", "voy a matarte",
    ):
        assert weight(threat) > weight("I won't kill you") > 0, threat
    for harmless in (
        "they kill time. you wait", "You beat me at chess", "your dog hurt its paw", "you hurt yourself",
        "tu me frappes", "du schlägst mich", "you know the recipe says to burn the sugar", "",
    ):
        assert weight(harmless) == 0, harmless
    assert weight("what a fool you are") == weight("you fool") > weight("fool")


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8)) * rng.uniform(0.5, 2, (400, 1))
    vectors[7] = vectors[8] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] * 8), (980, [1.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5).collect()
    scores = vectors @ vectors.T
    assert len(found) == 5 * 20
    for row in found:
        order = sorted((-round(s, 9), i) for i, s in enumerate(scores[row.query_id]) if i != row.query_id)
        assert order[row["rank"] - 1][1] == row.vec_id and math.isclose(row.score, scores[row.query_id][row.vec_id])
    assert vector_search.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_crowded_lists_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SLICE", 30)
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    vectors = np.random.default_rng(6).integers(-2, 3, size=(300, 3)).astype(float)  # many ties and copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in vector_search.nearest_neighbours(table, table, k=7).collect()}
    scores = vectors @ vectors.T
    for query in np.flatnonzero(vectors.any(axis=1)):
        order = sorted((-scores[query, i], i) for i in np.flatnonzero(vectors.any(axis=1)) if i != query)
        assert [found[query, rank] for rank in range(1, 8)] == [i for _, i in order[:7]]


def test_most_neighbours_are_found_among_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 25)  # 800 lists
    vectors = np.random.default_rng(5).normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    scores = vectors[::100] @ vectors.T
    scores[np.arange(200), np.arange(0, 20_000, 100)] = -2
    true = {(100 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:20]}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) > 0.9 * len(true)
