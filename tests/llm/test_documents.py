"""Operators that judge, scan, mix or encode documents. All texts, credentials and personal data here
are made up for the tests."""

from __future__ import annotations

import json
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feederflow.llm import bpe, classifier, fingerprint, mixing, pii, quality, secrets, token_counts

ODD = [None, "", "  \t\n", "a", "word " * 3000, "x" * 5000, "\0 \x1c é ́ 日本 🙂", "same text here", "same text here"]
PROSE = "The cost of the plan is set in the first part and it is for the town to say that more of the work can wait. "


@pytest.fixture
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts_and_verdicts(documents):
    good = [PROSE + f"Case {i} is the {i * 7}th of its kind and the list of names goes on to page {i}. " + " ".join(f"w{i}{k}" for k in range(60)) for i in range(20)]
    found = by_id(quality.quality_verdicts(documents([*good, "AB!!# " * 200, "a b c\nx\na b c\n \n \n", None])))
    assert all(found[i]["kept"] for i in range(20))
    assert found[20]["base_failed"] and not found[20]["kept"] and found[20]["n_symbols"] == 200
    assert (found[21]["n_words"], found[21]["n_repeat_words"], found[21]["n_dup_lines"], found[21]["word_chars"]) == (7, 6, 1, 7)
    assert found[22]["n_words"] == 0 and found[22]["base_failed"]
    assert quality.keep_good(documents(good)).count() == 20
    assert quality.quality_verdicts(documents(ODD)).count() == len(ODD) and quality.keep_good(documents([])).count() == 0


def test_quality_compares_each_language_with_itself(documents):
    random.seed(8)
    scripts = {"zh": "的一是不了人我在有他这中大来上国", "it": "aeioulnrstcdpmv", None: "的一是不了人我在", " ": "aeioulnrst"}
    rows = [(i, " ".join("".join(random.choices(scripts[lang], k=5)) for _ in range(150)), lang, "s") for i, lang in enumerate([*scripts] * 10)]
    stray = (40, " ".join("".join(random.choices(scripts["zh"], k=5)) for _ in range(150)), "it", "s")
    found = by_id(quality.quality_verdicts(documents([*rows, stray])))
    assert all(found[i]["kept"] for i in range(40)) and not found[40]["kept"]
    assert {found[i]["class_distance"] for i in range(40) if rows[i][2] in (None, " ")} == {0.0}
    assert sorted(r["doc_id"] for r in quality.keep_good(documents([*rows, stray])).collect()) == list(range(40))


def test_fingerprints_tell_texts_apart_and_count_long_ones(documents):
    texts = ["feederflow-rocks", "hmUh7YnrKTj`kT/^", "word " * 16_003, "word " * 17_003, "word " * 40_000, "end"]
    found = by_id(fingerprint.edit_report(documents([(10**9 * (i // 2) + i, t, "en", "s") for i, t in enumerate(texts)])))
    rows = [found[i] for i in sorted(found)]
    assert len({r["fingerprint"] for r in rows}) == len(texts) and rows[0]["near_next"] < 0.5
    assert rows[2]["near_next"] > 0.99 and 0.5 < rows[3]["near_next"] < 0.9 and rows[4]["near_next"] < 0.01


def test_fingerprints_ignore_order_and_measure_likeness(documents):
    lines = [" ".join(f"{c}{i}{k}" for k in range(12)) for i, c in enumerate("abcdefgh")]
    found = by_id(fingerprint.edit_report(documents(["\n".join(lines), "\n".join(lines[::-1]), "\n".join(lines[:4]), "other words entirely", None, ""])))
    assert found[0]["fingerprint"] == found[1]["fingerprint"] != found[2]["fingerprint"]
    assert found[0]["near_next"] == 1.0 and found[1]["near_next"] > 0.4 > found[2]["near_next"]
    assert found[4]["fingerprint"] == found[5]["fingerprint"] and found[4]["near_next"] == 1.0
    assert fingerprint.edit_report(documents(ODD)).count() == len(ODD) and fingerprint.edit_report(documents([])).count() == 0


def test_one_more_word_leaves_a_long_paragraph_alike(documents):
    words = [f"w{i}" for i in range(400)]
    found = by_id(fingerprint.edit_report(documents([" ".join(words), " ".join([*words[:5], "new", *words[5:]])])))
    assert found[0]["near_next"] > 0.9


def test_secrets_are_judged_by_their_owners(documents):
    example = "password=changeme123"
    rows = [(i, f"see {example} in the manual", "en", f"s{i}") for i in range(5)] + [(5, 'my token = "9f8e7d6c5b4a39281706f5e4"', "en", "s1"), (6, None, None, None)]
    found = by_id(secrets.find_secrets(documents(rows)))
    assert [(s["kind"], s["start"], s["end"], s["owners"], s["live"]) for s in found[0]["secrets"]] == [("assign", 4, 24, 5, False)]
    assert [(s["kind"], s["live"]) for s in found[5]["secrets"]] == [("assign", True), ("hex", True)] and not found[6]["secrets"]
    masked = by_id(secrets.mask_secrets(documents(rows)))
    assert masked[0]["text"] == rows[0][1] and masked[5]["text"] == 'my [secret]"' and masked[5]["n_chars"] == 12 and masked[6]["text"] is None
    assert secrets.mask_secrets(documents(ODD)).count() == len(ODD) and secrets.find_secrets(documents([])).count() == 0


def test_a_value_copied_all_over_one_source_is_no_live_secret(documents):
    rows = [(i, "set password=example-pass1 first", "en", "s0") for i in range(101)] + [(i, "set password=own-pass-77 first", "en", "s0") for i in range(200, 203)]
    found = by_id(secrets.find_secrets(documents(rows)))
    assert {(s["repositories"], s["live"]) for r in found.values() for s in r["secrets"]} == {(101, False), (3, True)}


def test_trained_field_finds_the_short_forms_of_numbers(documents):
    random.seed(10)

    def letter():
        area, mid, end, other = (random.randint(200, 999), random.randint(200, 999), random.randint(1000, 9999), random.randint(1000, 9999))
        short = f"{mid}-{end}"
        return f"Call +1 ({area}) {mid}-{end} for order {random.randint(200, 999)}-{other} or in {random.randint(1950, 2030)} . Later ask {short} again", short

    letters = [letter() for _ in range(400)]
    model = pii.train_field(documents([t for t, _ in letters[:200]]))
    found = by_id(pii.find_personal_data(documents([t for t, _ in letters[200:]]), model))
    linked = [[t[s["start"]:s["end"]] for s in found[i]["personal"] if s["kind"] == "linked_phone"] for i, (t, _) in enumerate(letters[200:])]
    hits = sum(short in spans for spans, (_, short) in zip(linked, letters[200:]))
    assert hits >= 190 and hits >= 0.95 * sum(map(len, linked))


def test_personal_data(documents):
    text = "Write to a.b@mail.example.com or call +1 (582) 555-9616; card 4111 1111 1111 1111, host 10.0.0.7, not 300.1.1.1"
    assert [(text[s:e], pii.KINDS[k]) for s, k, e in pii.full_mentions(text)] == [
        ("a.b@mail.example.com", "email"), ("+1 (582) 555-9616", "phone"), ("4111 1111 1111 1111", "card"), ("10.0.0.7", "ip")]
    assert pii.full_mentions("a@b.c+d@e.f") == [(0, 0, 5), (5, 0, 11)]
    numbers = [f"call +1 (582) 555-{n} now, again 555-{n} please" for n in range(1000, 1040)]
    found = by_id(pii.find_personal_data(documents([*numbers, None])))
    assert all("phone" in [s["kind"] for s in found[i]["personal"]] for i in range(40)) and found[40]["personal"] == []
    assert pii.find_personal_data(documents(ODD)).count() == len(ODD) and pii.find_personal_data(documents([])).count() == 0


def test_far_repeats_of_a_number_get_the_label_of_its_full_mention():
    text = "call +1 (582) 555-9616 today" + " or ask for 555-9616 there" * 60
    node = np.zeros((len(pii.features("")), pii.LABELS))
    node[0, 0] = 1.0
    model = pii.SkipChain(node, np.zeros((pii.LABELS, pii.LABELS)), 4 * np.eye(pii.LABELS))
    found = pii.partial_mentions(text, pii.full_mentions(text), model, 0.8)
    assert [(text[s:e], pii.KINDS[k]) for s, k, e in found] == [("555-9616", "phone")] * 60


def test_ordinary_words_in_an_address_are_no_names():
    text = "That is it. Mail that.smith@mail.example.com and say that Smith wrote."
    graph = pii.Graph(text, pii.full_mentions(text))
    assert [text[a:b] for a, b in graph.spans] == ["that.smith@mail.example.com", "Smith"]


def test_field_learns_from_the_whole_text(documents):
    text = "\n".join(f"see 555-{1000 + i % 100} here" for i in range(400))
    lines = documents([text, "a 1\nb 2"]).orderBy("doc_id").select(pii.fragments(F.col("text")).alias("x")).collect()
    drawn = Counter(x.split()[1] for x in lines[0]["x"])
    assert sum(drawn.values()) == 50 and list(drawn.values()).count(4) >= 12 and lines[1]["x"] == ["a 1", "b 2"]


def test_classifier_on_held_out_texts(documents, spark):
    random.seed(5)
    texts = [" ".join(random.choices(["plain", "words", "about", "things"] if i % 2 else ["BUY!!", "NOW!!", "###", "$$$"], k=30)) for i in range(200)]
    docs, labels = documents(texts), spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = classifier.score_quality(docs, classifier.train_quality(docs, labels)).where("held_out").collect()
    assert scored and all(r["predicted"] == r["doc_id"] % 2 for r in scored)


def test_classifier_reads_long_words_to_their_end():
    random.seed(9)
    texts = ["的一是不了人我在" * 10 + "".join(random.choices("有他这中" if i % 2 else "大来上国", k=300)) for i in range(60)]
    scorer = classifier.Scorer(classifier.SubwordModel.train(texts[:40], [i % 2 for i in range(40)]))
    assert all((scorer.score(t) > 0.5) == i % 2 for i, t in enumerate(texts[40:])) and set(scorer.words) == {classifier.AGAIN}
    model = scorer.model
    long = "ab" * classifier.SLICE
    assert sum(map(len, model.features(long))) == len(long) + 1


def test_mix_meets_targets(documents):
    random.seed(6)
    rows = [(i, " ".join(["w"] * random.randint(1, 40)), "en", random.choice(["a", "b", "c", None])) for i in range(600)] + [(600, "w w", "en", "tiny"), (601, None, "en", "a")]
    mixed = mixing.mix_sources(documents(rows)).collect()
    for source in ("a", "b", "c", None):
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 40
    assert next(r for r in mixed if r["source"] == "tiny")["taken"] == 6 and max(r["copies"] for r in mixed) <= 3
    times = Counter(r["doc_id"] for r in mixing.take_mix(documents(rows)).collect())
    assert times == Counter({r["doc_id"]: r["copies"] for r in mixed if r["copies"]})
    assert mixing.mix_sources(documents([])).count() == 0


def test_tokens_equal_the_library_and_decode(documents, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    random.seed(7)
    texts = ["" if t is None else t for t in ODD] + ["Don't  STOP'S it''s ΣΑΣ a<|endoftext|>b \x1cq", *("".join(random.choices("abehinrst' .,!1Σ", k=50)) for _ in range(300))]
    encoded = bpe.encode_documents(documents(texts), vocabulary)
    found = by_id(bpe.decode_documents(encoded, vocabulary))
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))


def test_an_encoder_remembers_only_so_many_words(vocabulary):
    with open(vocabulary) as f:
        encoder = bpe.Encoder(json.load(f))
    for i in range(0, 140_000, 1000):
        encoder.encode(" ".join(f"{n:x}" for n in range(i, i + 1000)))
    # Every task has an encoder of its own, beside all else that the machine holds.
    assert 0 < len(encoder.words) + len(encoder.words.older) <= 1 << 17


def test_length_histogram_answers_every_limit(documents, vocabulary):
    texts = ["a " * n for n in (0, 3, 3, 10, 2000)] + [None]
    limits = token_counts.context_limits(token_counts.length_histogram(documents(texts), vocabulary)).cache()
    for limit in (0, 1, 3, 5, 10, 11, 1999, 2000, 9999):
        assert token_counts.truncated_total(limits, limit) == sum(min(n, limit) for n in (3, 3, 10, 2000))
    assert limits.agg(F.sum("documents")).first()[0] == 6
