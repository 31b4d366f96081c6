"""Operators over documents, compared with plain statements of their rules on small rows."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adrank.llm import byte_pairs, mixing, near_duplicates, order_minhash, personal_data, quality_rules, secrets, weak_quality
from adrank.llm.components import connected

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(n))


def texts() -> list[str | None]:
    """Made-up texts: prose, near and exact copies, and odd ones."""
    base = prose(1, 120)
    near = [base.replace(word, "zz", 1) for word in base.split()[:3]]
    # The token and the key id are invented for the test.
    secret = prose(2, 30) + ' token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" AKIA' + "Z" * 16
    odd = [None, "", " \n\t", "one", "ONE", "a b", "é ü 漢字 😀 don't  x\n\n", "tok " * 400, "same line\n" * 30]
    return [base, base, *near, secret, *odd, *[prose(i, 40 * i) for i in range(3, 12)]]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with repeated rows, null columns and a column whose name operators use themselves."""
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], len(t or ""), "extra") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for i, text in enumerate(texts()):
        words = WORD.findall((text or "").lower())
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(map(tuple, [words] if words else []))
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert len(found) == len(sets) + 1
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = [r.doc_id for r in near_duplicates.without_near_duplicates(docs).collect()]
    assert len(kept) == len(set(kept)) and 0 in kept and not {1, 2, 3, 4} & set(kept)


def test_unlike_first_class_of_a_bucket_hides_no_pair(spark):
    # The first class is too large for the others; 400 and 420 lie in one size cell or in two, and so do 80 and 100.
    rows = [(0, 900, [7]), (1, 400, [7]), (2, 420, [7]), (3, 900, [8]), (4, 80, [8]), (5, 100, [8]), (6, 50, [9])]
    classes = spark.createDataFrame(rows, "node long, n_shingles long, bands array<long>")
    family = {r.node: r.family for r in near_duplicates.candidate_families(classes, 80).collect()}
    assert family == {1: 1, 2: 1, 4: 4, 5: 4}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    roots = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_quality_measures(docs, empty):
    def measures(text):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {r.doc_id: tuple(r[c] for c in columns) for r in quality_rules.with_measures(docs).collect()}
    assert found == {i: measures(t) for i, t in enumerate(texts())}
    assert quality_rules.with_measures(empty).count() == 0


def test_cutoffs_need_proof(spark):
    chance = quality_rules.chance_of_at_most(F.col("k"), F.col("n"), 0.01)
    rows = spark.createDataFrame([(0, 1000), (3, 1000), (11, 1000), (0, 0)], "k long, n long").select(chance.alias("p")).collect()
    assert [round(r.p, 6) for r in rows] == [0.000043, 0.010073, 1.0, 1.0]
    good = [(i, "en", 200, 1000, 0, 5, 0, 1) for i in range(5000)] + [(9000 + i, "en", 200, 1000, 190, 5, 0, 0) for i in range(50)]
    measured = spark.createDataFrame(good, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, quality int")
    measured = measured.withColumn("n_repeat_words", F.lit(0).cast("long"))
    labels = measured.select("doc_id", "quality")
    verdict = quality_rules.judged(measured, quality_rules.proven_cutoffs(measured, labels))
    assert verdict.filter("kept != (quality = 1)").count() == 0
    few = labels.filter("doc_id < 20")
    assert quality_rules.judged(measured, quality_rules.proven_cutoffs(measured, few)).filter("NOT kept").count() == 0


def test_secrets_and_masks(docs, empty):
    spans = {r.doc_id: r.spans for r in secrets.with_secrets(docs).select("doc_id", secrets.written_spans(F.col("secrets")).alias("spans")).collect()}
    text = texts()[5]
    at = text.index("token")
    assert spans.pop(5) == f"assign:{at}:{at + 49},hex:{at + 9}:{at + 49},access:{at + 51}:{at + 71}"
    assert set(spans.values()) == {""}
    masked = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    assert masked[5] == text[:at] + '[SECRET]" [SECRET]' and masked[6] is None and masked[0] == texts()[0]
    assert secrets.without_secrets(empty).count() == 0


def test_random_strings_stand_out_among_writing(spark):
    # Invented keys, one of each encoding and length, among many invented paths, names and ids.
    rng = random.Random(4)
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    forms = [("0123456789ABCDEF", 32), (upper + "234567", 32), (upper + upper.lower() + digits + "+/", 20), (upper + upper.lower() + digits + "+/", 40), (upper + upper.lower(), 24)]
    keys = ["".join(rng.choice(symbols) for _ in range(n)) for symbols, n in forms]
    words = "user local share python config module storage Report Summary Final holiday picture archive version index MAX RETRY COUNT".split()
    written = [rng.choice("/-_").join([*rng.choices(words, k=5), str(rng.randint(1, 2030))]) for _ in range(3000)]
    written += ["".join(w.title() for w in rng.choices(words, k=5)) for _ in range(500)] + ["".join(rng.choices(words, k=5)).upper() for _ in range(500)]
    rows = spark.createDataFrame([*enumerate([*keys, *written])], "doc_id long, text string")
    found = secrets.with_secrets(rows).filter("size(secrets) > 0").select("doc_id").collect()
    assert {r.doc_id for r in found} == set(range(len(keys)))


def test_mix_meets_targets_and_repeats_exactly(docs, empty):
    shares = mixing.with_shares(mixing.sized(docs.drop("size")))
    rows = [r.asDict() for r in shares.collect()]
    assert sorted(map(str, rows)) == sorted(map(str, [r.asDict() for r in shares.collect()]))
    largest = max(r["size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= largest
        assert max(r["copies"] for r in own) <= 3
    assert mixing.training_order(docs).count() == sum(r["copies"] for r in rows)
    assert mixing.training_order(empty).count() == 0


def test_tokens_match_the_library_and_decode(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    library = byte_pairs.vocabulary(folder)
    found = {r.doc_id: (r.ids, bytes(r.decoded)) for r in byte_pairs.decoded(byte_pairs.encoded(docs, folder), folder).collect()}
    assert found == {i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts())}
    assert byte_pairs.token_digests(empty, folder).count() == 0


def test_texts_are_decoded_alike_with_and_after_encoding(docs):
    folder = os.environ["TOKENIZER_DIR"]
    both = [byte_pairs.encoded(docs, folder, decode=True), byte_pairs.decoded(byte_pairs.encoded(docs, folder), folder)]
    assert both[0].schema == both[1].schema
    assert sorted(both[0].collect()) == sorted(both[1].collect())


def test_fingerprints_see_edits_and_order(spark, empty):
    words = prose(5, 400).split()
    pairs = [(words, words), (words, words[:300] + prose(6, 100).split()), (words, prose(7, 400).split()), ([], []), (["x"], [])]
    rows = spark.createDataFrame([(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(pairs)], "id int, a string, b string")
    both = order_minhash.with_fingerprint(order_minhash.with_fingerprint(rows, "a", "fa"), "b", "fb")
    same, edited, other, blank, half = [r.near for r in both.orderBy("id").select(order_minhash.likeness("fa", "fb").alias("near")).collect()]
    assert (same, blank, half) == (1, 1, 0) and 0.15 < edited < 0.8 and other < edited / 2
    assert order_minhash.with_fingerprint(empty, "text", "f").count() == 0


def test_fingerprints_see_count_and_order_of_repeats(spark):
    line, blocks = prose(8, 12) + "\n", [(prose(i, 60) + "\n") * 3 for i in (9, 10, 11)]
    rows = spark.createDataFrame([(0, line * 3, line * 1000), (1, "".join(blocks), "".join(blocks[::-1]))], "id int, a string, b string")
    both = order_minhash.with_fingerprint(order_minhash.with_fingerprint(rows, "a", "fa"), "b", "fb")
    count, order = [r.near for r in both.orderBy("id").select(order_minhash.likeness("fa", "fb").alias("near")).collect()]
    assert count < 0.1 and 0.1 < order < 0.6


def test_surrogates_keep_type_and_identity(spark, empty):
    # Invented people, addresses and numbers.
    rows = [(1, "Frau Anna Beck, ab.12@mail.example.com, 10.0.0.1"), (2, "Frau Anna Beck: +1 (017) 555-7713, 4111111111111111"), (3, None), (4, "nothing here")]
    data = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    first, again, second = [r.text for r in personal_data.pseudonymized(data, "key").filter("doc_id < 3").orderBy("doc_id").collect()]
    assert first == again and not re.search("Anna|Beck|ab.12|mail.example.com|10.0.0.1|555-7713|4111111111111111", first + second)
    name = re.match(r"Frau \w+ \w+", first)[0]
    assert second.startswith(name) and name.split()[1].endswith(personal_data.GIVEN_ENDINGS["latin", "f"])
    card = re.search(r"\d{16}", second)[0]
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    assert personal_data.pseudonymized(empty, "key").count() == 0


def test_parts_of_a_name_keep_their_surrogates(spark):
    # Invented people.
    text = "Mr. John Smith met Mrs. Smith. John Smith's car, Smith said, is O'x@mail.example.com; Smithers left."
    row = personal_data.pseudonymized(spark.createDataFrame([(text,)], "text string"), "key").first()
    found = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs\. (\w+)\. (\w+) (\w+)'s car, (\w+) said, is O'\w@\w+\.example\.org; Smithers left\.", row.text)
    given, surname, wife, given_again, *surnames = found.groups()
    assert given == given_again != "John" and {surname, wife, *surnames} == {surname} != {"Smith"} and row.n_entities == 6


def test_ordinary_words_stay_beside_names_of_the_same_spelling(spark):
    # An invented person.
    text = "Mr. Will May came in May. Will you write? Then May left, and Will May wrote."
    row = personal_data.pseudonymized(spark.createDataFrame([(text,)], "text string"), "key").first()
    given, surname = re.match(r"Mr\. (\w+) (\w+) ", row.text).groups()
    assert row.text == f"Mr. {given} {surname} came in May. Will you write? Then {surname} left, and {given} {surname} wrote."
    assert {given, surname}.isdisjoint({"Will", "May"}) and row.n_entities == 4


def test_many_given_names_stay_single_words(spark):
    # Two thousand invented people.
    word = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(4)).capitalize()
    people = spark.createDataFrame([(f"Frau {word(i * 7)} Beck",) for i in range(2000)], "text string")
    names = {r.text for r in personal_data.pseudonymized(people, "key").collect()}
    assert len(names) == 2000 and all(re.fullmatch(r"Frau [A-Z][a-z]+ [A-Z][a-z]+", name) for name in names)


def test_surrogate_names_never_run_out(spark, monkeypatch):
    # Eight surnames of three syllables for twelve invented people.
    monkeypatch.setitem(personal_data.SYLLABLES, "latin", ("bar", "cor"))
    people = spark.createDataFrame([(f"Mr. {a}{b}",) for a in "ABCD" for b in ("eck", "olm", "und")], "text string")
    assert personal_data.pseudonymized(people, "key").select("text").distinct().count() == 12


def test_learned_quality_on_held_out_rows(spark, empty):
    good = [(i, prose(i, 150)) for i in range(120)]
    bad = [(1000 + i, " ".join(w + "$$$ ###" for w in prose(i, 100).split())) for i in range(60)]
    data = spark.createDataFrame([*good, *bad, (5000, None)], "doc_id long, text string")
    kept = {r.doc_id for r in weak_quality.with_quality(data).filter("kept").collect()}
    assert len(kept & set(range(120))) > 110 and len(kept - set(range(120))) < 5
    assert weak_quality.with_quality(empty).count() == 0
