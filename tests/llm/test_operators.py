"""Corpus operators against brute-force versions and on odd rows.

All texts, names, keys and card numbers here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.llm import (automaton, decontamination, fingerprints, languages, mixing, near_duplicates, pseudonyms,
                           quality, secret_scan, sharding, warc)
from tradewind.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def frame(spark, rows):
    """Documents with a column whose name clashes with results."""
    return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)


def words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts with copies edited to different degrees, and odd rows."""
    rng = random.Random(3)
    rows, n = [], 0
    for _ in range(25):
        base = words(rng, rng.randrange(8, 120))
        for _ in range(rng.randrange(1, 6)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                text[rng.randrange(len(text))] = "edit%d" % rng.randrange(99)
            rows.append((n, " ".join(text), rng.choice(["en", "de"]), rng.choice(["a", "b", None])))
            n += 1
    rows += [(n, None, None, None), (n + 1, "", "en", "a"), (n + 2, " \t\n", "en", "a"), (n + 3, "one two", None, "b"),
             (n + 4, "ONE  two", None, "b"), (None, "one two", "en", "b"), rows[0], (n + 5, "é ü 漢字 " * 3000, "en", "c")]
    return rows, frame(spark, rows).cache()


def brute_components(rows):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows if doc_id is not None}
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_equal_brute_force(spark, corpus, monkeypatch):
    rows, docs = corpus
    want = brute_components(rows)
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got if r.doc_id is not None} == want
    assert [tuple(r)[1:] for r in got if r.doc_id is None] == [(1, None, True)]
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i in want if want[i][2])


def test_near_duplicates_of_texts_that_share_an_id(spark):
    rng = random.Random(8)
    first, second, third = (" ".join(words(rng, 40)) for _ in range(3))
    rows = [(1, first), (2, first + " more"), (2, second), (3, second + " more"), (4, third), (4, third + " more")]
    kept = near_duplicates.drop_near_duplicates(frame(spark, [(*row, None, None) for row in rows])).collect()
    assert len(kept) == 3
    assert {(1, first), (2, second)} < {(r.doc_id, r.text) for r in kept} and 4 in {r.doc_id for r in kept}


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(7, 7), (100, 99), (99, 100)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {100: 99}


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, 200, 900)), None, None) for i in range(150)]
    rows += [(1000 + i, text + " one more", None, None) for i, text, *_ in rows]
    rows += [(2000, rows[0][1], "de", "a"), (None, rows[0][1], None, None), (2001, None, None, None), (2002, "", None, None)]
    docs = frame(spark, rows)
    lexicons = spark.sparkContext.broadcast(fingerprints.fit_lexicons(docs))
    marked = fingerprints.with_fingerprints(docs, lexicons)
    assert marked.columns == [*docs.columns, "fingerprint"]
    got = {r.doc_id: r.fingerprint for r in marked.collect()}
    assert got[0] == got[2000] == got[None] and got[2001] == got[2002]
    pairs = [(got[i], got[1000 + i], got[(i + 1) % 150]) for i in range(150)]
    near = (spark.createDataFrame(pairs, "own string, edited string, other string")
            .select(fingerprints.likeness_of("own", "edited"), fingerprints.likeness_of("own", "other")).collect())
    assert sum(edited > 0.6 > 0.3 > other for edited, other in near) > 140


def test_secrets_equal_regular_expressions():
    scanner = secret_scan.Scanner()
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rng = random.Random(5)
    parts = ["token", "password", "SECRET", "api_key", "=", ":", " ", '"', "abc", "0123456789ab", "deadbeefdeadbeef", "AKIA",
             "ABCDEFGH123456", "é", "\n", "x=y", "--", "pass"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        want = [(m.start(), m.end(), 0) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [s for s in scanner.scan(text) if s[2] < 3] == sorted(want, key=lambda s: (s[0], s[2])), text


def test_automaton_is_minimal():
    found = automaton.compile_patterns([automaton.parse("(ab|cb)+d?")], anywhere=False)
    assert len(found.following) == 5  # start, a half pair, a whole pair, the end, and failure


def test_secrets_of_odd_texts(spark):
    rows = [(1, None, None, None), (2, "", None, None), (3, "é token: abcdefabcdef0123", None, None)]
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(frame(spark, rows)).collect()}
    assert got == {1: [], 2: [], 3: [("assign", 2, 25), ("hex", 9, 25)]}


def test_pseudonyms_keep_formats_and_links(spark):
    text = "4111 1111 1111 1111, 4111111111111111; +1 (017) 555-7713 10.0.0.255 a.b@mail.example.com 1990-02-28 1990-02-29"
    rows = [(1, text, None, None), (2, "x 4111111111111111 y", None, None), (3, None, None, None), (4, "", None, None)]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(frame(spark, rows), "k").collect()}
    new = got[1].text
    assert re.fullmatch(r"(\d{4} ){3}\d{4}, \d{16}; \+1 \(\d{3}\) \d{3}-\d{4} (\d{1,3}\.){3}\d{1,3} "
                        r"user[0-9a-f]{24}@mail\.example\.com \d{4}-\d\d-\d\d 1990-02-29", new)
    card = new[21:37]
    assert new[:19].replace(" ", "") == card == got[2].text[2:18] != "4111111111111111"
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    assert (got[3].text, got[3].n_replaced, got[4].text, got[4].n_replaced) == (None, 0, "", 0)


def test_pseudonyms_of_other_countries(spark):
    texts = {"andré@mail.example": r"user[0-9a-f]{24}@mail\.example", "(josé.garcía@müller.example)": r"\(user[0-9a-f]{24}@müller\.example\)",
             "+49 30 1234567": r"\+49 \d\d \d{7}", "+33 1 23 45 67 89.": r"\+33 \d( \d\d){4}\.", "+49 (0)30/123 45-67": r"\+49 \(\d\)\d\d/\d{3} \d\d-\d\d",
             "+49 30 1234567 10.0.0.255": r"\+49 \d\d \d{7} (\d{1,3}\.){3}\d{1,3}"}
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(frame(spark, rows), "k").collect()}
    for i, (text, form) in enumerate(texts.items()):
        assert re.fullmatch(form, got[i].text) and got[i].text != text and got[i].n_replaced == 1 + (i == 5), got[i]


def test_pseudonyms_of_national_forms(spark):
    texts = {"123-45-6789": r"\d{3}-\d\d-\d{4}", "5551234567": r"\d{10}", "12/03/1990": r"\d\d/\d\d/\d{4}", "31.12.1990": r"\d\d\.\d\d\.\d{4}",
             "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d", "GB82WEST12345698765432": r"GB\d\dWEST\d{14}", "2100-05-05": r"\d{4}-\d\d-\d\d"}
    rows = [(i, f"so {text}, yes", None, None) for i, text in enumerate(texts)] + [(90, "the year 2100, page 12345 of 31.12", None, None)]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(frame(spark, rows), "k").collect()}
    for i, (text, form) in enumerate(texts.items()):
        new = got[i].text[3:-5]
        assert re.fullmatch(form, new) and new != text, got[i]
        if text[:2].isalpha():
            plain = new.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert got[90].text == rows[-1][1]


def test_fingerprints_use_only_terms_of_the_band(spark):
    rng = random.Random(7)
    rows = [(i, " ".join({"all", *words(rng, 30, 60), f"rare{i}"}), None, None) for i in range(400)]
    counts = {}
    for _, text, *_ in rows:
        for word in set(text.split()):
            counts[word] = counts.get(word, 0) + 1
    lexicons = fingerprints.fit_lexicons(frame(spark, rows), (0.1, 0.5))
    want = [word for word, n in counts.items() if 40 <= n <= 200]
    assert lexicons.terms.tolist() == sorted(int(x) for x in fingerprints.hash_words([w.encode() for w in want]))
    a, b = (fingerprints.fingerprint(text, lexicons) for text in (rows[0][1], rows[0][1].upper() + " unseen"))
    assert a == b


def test_digit_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    got = [r[0] for r in numbers.select(pseudonyms.permuted_digits(F.col("n"), F.lit("k"))).collect()]
    assert sorted(got) == [f"{i:03}" for i in range(1000)] and got != sorted(got)


def test_web_archive_records(spark):
    page = '<title>A &amp; B</title><script>x="</p>"</script><p>One <b>two</b></p><!-- no --><a href="/x?a=1&amp;b=2">link</a>'
    source = {"record_id": "<urn:uuid:1>", "target_uri": "http://h.example/", "date": "2020-01-01T00:00:00Z", "http_headers": {"Server": "s"}, "payload": page}
    kinds = "record_id string, target_uri string, date string, http_headers map<string, string>, payload string"
    derived = lambda response: warc.derive_records(spark.createDataFrame([tuple(response.values())], kinds)).collect()
    metadata, text = derived(source)
    assert text["content"] == "One two\nlink" and text["refers_to"] == metadata["refers_to"] == "<urn:uuid:1>"
    assert '"url": "http://h.example/x?a=1&b=2"' in metadata["content"] and '"title": "A & B"' in metadata["content"]
    head, body = text["record"].split("\r\n\r\n", 1)
    assert f"Content-Length: {len(text['content'].encode())}" in head and body == text["content"] + "\r\n\r\n"
    assert f"WARC-Block-Digest: {warc.digest(text['content'].encode())}" in head
    empty = derived({**source, "payload": None, "http_headers": None, "target_uri": None, "date": None})
    assert empty[1]["content"] == "" and re.search("\r\nWARC-Date: 20\\d\\d-", empty[1]["record"])


def test_web_archive_files_are_read_back(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", f"<p>é {i}</p>\n\n<p>two</p>" * i) for i in range(20)] + [(99, None, None)],
                                  "page_id long, url string, html string")
    records = warc.derive_records(warc.page_responses(pages), "2020-01-01T00:00:00Z").repartition(3)
    warc.write_records(records, str(tmp_path / "files"))
    got = {(r.fields["WARC-Record-ID"], r.fields["WARC-Date"], r.content) for r in warc.read_records(spark, str(tmp_path / "files")).collect()}
    assert got == {(r.record_id, "2020-01-01T00:00:00Z", r.content) for r in records.collect()} and len(got) == 42


def test_languages_on_held_out_text(spark):
    rng = random.Random(1)
    parts = {"aa": ["kato", "rima", "solu", "pena"], "bb": ["wexi", "zurg", "qolv", "jyth"]}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(2)) for _ in range(40))
    known = frame(spark, [(i, text("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb", None) for i in range(60)])
    new = [(i, text("aa" if i % 2 else "bb"), None, None) for i in range(20)] + [(90, None, None, None), (91, "12 !", None, None)]
    learned = languages.learn_dictionaries(known)
    got = {r.doc_id: r for r in languages.identify_languages(frame(spark, new), learned).collect()}
    assert all(got[i].lang_pred == ("aa" if i % 2 else "bb") and 0 <= got[i].score <= 1 for i in range(20))
    assert got[90].lang_pred == got[91].lang_pred == "und"
    assert [r.lang_pred for r in languages.identify_languages(frame(spark, new[:1]), {}).collect()] == ["und"]


def test_quality_on_held_out_text(spark):
    rng = random.Random(2)
    def text(grade):
        found = words(rng, 40, 60)
        return " ".join(w + "###" for w in found) if grade == 0 else " ".join(found + ["awful"] * (grade == 1))
    rows = [(i, text(i % 3), None, None) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 1)) for i in range(450)] + [(450, None, 1), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    docs = frame(spark, rows + [(900, None, None, None)])
    model = quality.fit_quality(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = {r.doc_id: r for r in quality.grade_documents(docs, model).collect()}
    assert all(got[i].kept == (i % 3 == 2) for i in range(450, 600)) and not got[900].kept
    assert all(r.p_readable >= r.p_clean and 0 <= r.expected_grade <= 2 for r in got.values())
    assert quality.keep_clean(docs, model).columns == docs.columns


def test_lookup_table_is_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names, 1009)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer)) < 250
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)
    got = sharding.assign_shards(frame(spark, [(1, "a", None, None), (1, "b", None, None), (None, "c", None, None)]), 4).collect()
    assert len(got) == 3 and got[0].shard == got[1].shard and all(0 <= r.shard < 4 for r in got)


def test_leaks_equal_search_by_text(spark):
    rng = random.Random(4)
    items = [(i, " ".join(words(rng, 12, 300)) + "? " + " ".join(words(rng, 5, 300)) + ".") for i in range(30)]
    rows = [(i, " ".join(words(rng, 90, 300)) + ("\n" + items[i][1] + " " if i < 20 else " ") + " ".join(words(rng, 30, 300)), None, None)
            for i in range(40)]
    rows += [(50, None, None, None), (51, "", None, None), (None, items[3][1], None, None), (52, items[4][1].split("?")[0], None, None)]
    benchmark = spark.createDataFrame(items + [(70, None), (71, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(spark, rows), benchmark).collect()}
    assert got == {(i, i) for i in range(20)} | {(None, 3)}
    kept = decontamination.drop_leaks(frame(spark, rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == {*range(20, 40), 50, 51, 52}
    assert decontamination.find_leaks(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_leaks_with_changed_words(spark):
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, 20, 300)) + "? " + " ".join(words(rng, 4 + i % 9, 300)) + ".") for i in range(30)]
    rows = []
    for i, text in items:
        changed = text.split()
        for place in rng.sample(range(len(changed)), i % 3):
            changed[place] = "other"
        inner = changed if i < 24 else words(rng, 30, 300)
        rows.append((i, " ".join(words(rng, 90, 300) + inner + words(rng, 30, 300)), None, None))
    found = decontamination.find_leaks(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(24)}


def test_leaks_in_other_scripts(spark):
    items = [(1, "Какая река самая длинная в Европе? Это Волга."), (2, "世界上最高的山峰是哪一座？珠穆朗玛峰。"), (3, "?! ...")]
    rows = [(1, "Вопрос дня. " + items[0][1] + " Спасибо.", None, None), (2, "今天的问题：" + items[1][1] + "谢谢大家", None, None),
            (3, "Самая длинная улица в городе. 山上有一座庙。 ?! ...", None, None)]
    found = decontamination.find_leaks(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2)}


def test_mix_meets_its_targets(spark, corpus):
    rows, docs = corpus
    mix = mixing.words_taken(mixing.mix_sources(docs, block=64)).collect()
    assert len(mix) == len(rows) and all(r.taken <= 2 * r.size for r in mix)
    for source in {r.source for r in mix}:
        mine = [r for r in mix if r.source == source]
        assert sum(r.size for r in mine) == mine[0].source_size
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1
    assert sorted(map(str, mix)) == sorted(map(str, mixing.words_taken(mixing.mix_sources(docs.repartition(5), block=64)).collect()))
    assert list(mixing.capped_targets([10, 10, 100], [3, 1, 2], 180, [20, 20, 200])) == [20, 20, 140]
    assert mixing.mixed_texts(docs, block=64).columns == docs.columns


def test_rows_without_ids_are_mixed_one_by_one(spark):
    docs = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("doc_id"), F.concat(F.lit("text number "), "id").alias("text"),
        F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"))
    mixed = mixing.mixed_texts(docs, weights=(1.0, 1.0), share=1.0)
    times = mixed.groupBy("text").count().agg(F.count("*"), F.max("count")).first()
    assert tuple(times) == (30_000, 1)


def test_mixed_texts_alternate_between_sources(spark):
    rows = [(i, " ".join(["word"] * 16), None, "ab"[i % 2]) for i in range(2000)]
    mixed = mixing.mixed_texts(frame(spark, rows), weights=(3.0, 1.0), share=1.0, block=64).collect()
    for i in range(0, len(mixed) - 200, 200):
        assert abs(sum(r.source == "a" for r in mixed[i:i + 200]) - 150) <= 16
    assert all(a.doc_id != b.doc_id for a, b in zip(mixed, mixed[1:]))


def test_empty_tables(spark):
    docs = frame(spark, [(1, "a", None, None)]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicates(docs).count() == 0
    lexicons = spark.sparkContext.broadcast(fingerprints.fit_lexicons(docs))
    assert fingerprints.with_fingerprints(docs, lexicons).count() == 0
    assert quality.grade_documents(docs, quality.fit_quality(docs, labels)).count() == 0
    assert languages.identify_languages(docs, languages.learn_dictionaries(docs)).count() == 0
    assert mixing.mixed_texts(docs).count() == 0
    assert sharding.assign_shards(docs).count() == secret_scan.find_secrets(docs).count() == 0
    assert pseudonyms.pseudonymise(docs, "k").count() == 0


def test_rows_that_share_an_id_or_have_none_are_judged_each_for_itself(spark):
    rng = random.Random(12)
    item, clean = (" ".join(words(rng, 30, 300)) for _ in range(2))
    rows = [(1, item, None, "a"), (1, clean, None, "a"), (None, item, None, "a"), (None, clean, None, "a")]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r.text for r in decontamination.drop_leaks(frame(spark, rows), benchmark).collect()] == [clean] * 2
    blank = [(2, " ", None, "a"), (2, " ", None, "a"), (None, None, None, "b"), (None, None, None, "b"), *rows]
    taken = mixing.words_taken(mixing.mix_sources(frame(spark, blank))).collect()
    assert sorted(r.size for r in taken) == [0] * 4 + [30] * 4
    near = [(3, item, None, "a"), (3, item + " more", None, "a")]
    assert [(r.component_id, r.kept) for r in near_duplicates.near_duplicates(frame(spark, near)).collect()] == [(3, True)] * 2
    assert near_duplicates.drop_near_duplicates(frame(spark, near)).count() == 1


def test_every_pair_of_many_is_linked(spark):
    rng = random.Random(13)
    texts = [" ".join(words(rng, 30)) for _ in range(3000)]
    rows = [(2 * i + more, text + " more" * more, None, None) for i, text in enumerate(texts) for more in (0, 1)]
    rows += [rows[5]] * 700
    got = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(frame(spark, rows)).collect()}
    assert got == {(i, i - i % 2) for i in range(6000)}


def test_columns_of_the_caller_stay(spark):
    names = ["doc_id", "text", "source", "_row", "_copy", "_text", "_slot", "_grade", "_found", "row", "document", "slot", "first"]
    docs = spark.createDataFrame([(1, "One text of several words.", "a", *range(10))], names)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for got in (mixing.mixed_texts(docs), near_duplicates.drop_near_duplicates(docs), decontamination.drop_leaks(docs, benchmark),
                sharding.assign_shards(docs).drop("shard"), pseudonyms.pseudonymise(docs, "k").drop("n_replaced").select(names),
                languages.identify_languages(docs, {}).select("doc_id", "source", *names[3:])):
        assert all(tuple(r)[-10:] == tuple(range(10)) for r in got.collect())
    assert quality.keep_clean(docs, quality.fit_quality(docs, labels)).columns == names
