import hashlib

import numpy as np
from pyspark.sql import functions as F

from starsieve.llm import language_id
from starsieve.llm.decontamination import benchmark_overlap, drop_contaminated, with_hit_words
from starsieve.llm.language_id import identify_languages, language_profiles
from starsieve.llm.license_scan import license_notices
from starsieve.llm.personal_data import find_personal_data
from starsieve.llm.secret_scan import find_secrets, secrets_in
from starsieve.llm.toxicity import Lexicon, drop_toxic, folded, learn_lexicon, score_toxicity

PASSAGE = "the quick brown fox jumps over the lazy dog while seven small birds watch from trees"


def found(df, text_of):
    return {r.doc_id: [(s.kind, text_of[r.doc_id - 1][s.start:s.end]) for s in r.spans] for r in df.collect()}


def test_benchmark_windows_and_short_items(spark, texts):
    items = spark.createDataFrame([(1, PASSAGE), (2, "Short item"), (3, None), (None, "lonely"), (2, "Short item")], "item_id long, text string")
    long_text = "word " * 400 + PASSAGE.upper()
    docs = texts("x " + PASSAGE.replace(" ", "--"), " ".join(PASSAGE.split()[:12]), "a short, item", None, "", long_text)
    for block_bytes in (1 << 20, 1):  # in one broadcast, and item by item
        got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated)
               for r in with_hit_words(benchmark_overlap(docs, items, block_bytes=block_bytes)).collect()}
        assert got == {1: (17, 16, ["1"], True), 2: (12, 0, [], False), 3: (3, 2, ["2"], True), 4: (0, 0, [], False), 5: (0, 0, [], False),
                       6: (416, 16, ["1"], False)}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]
    assert benchmark_overlap(docs, items.where("false")).where(F.size("spans") > 0).count() == 0


def test_personal_data(texts):
    # Made-up addresses and numbers.
    rows = ["ü a.b@mail.example.com, @x.y b@c", "10.0.0.255 and 10.0.0.256", "4111 1111 1111 1111 4111 1111 1111 1111", "+1 (017) 555-7713", None,
            "her ssn was 219-45-6781.", "1" * 50_000]
    assert found(find_personal_data(texts(*rows)), rows) == {
        1: [("email", "a.b@mail.example.com")], 2: [("ip", "10.0.0.255")], 3: [], 4: [("phone", "+1 (017) 555-7713")], 5: [],
        6: [("ssn", "219-45-6781")], 7: []}
    alone = ["4111 1111 1111 1111"]
    assert found(find_personal_data(texts(*alone)), alone) == {1: [("card", alone[0])]}


def test_very_long_texts_of_numbers(texts):
    # Made-up numbers.
    rows = ["7" * 1_000_000 + ".1.2.3 at 10.0.0.1", "12345 " * 60_000 + "ssn 219-45-6780", "0" * 5000 + "1.2.3.4"]
    assert [[s[0] for s in spans] for spans in found(find_personal_data(texts(*rows)), rows).values()] == [["ip"], ["ssn"], ["ip"]]


def test_personal_numbers_of_new_forms_and_joined_to_other_text(texts):
    # Made-up numbers.
    rows = {"pay GB29NWBK60161331926819 now": "GB29NWBK60161331926819", "to CH9300762011623852957 please": "CH9300762011623852957",
            "SSN:219-45-6780": "219-45-6780", "ssn=219-45-6780": "219-45-6780", "<td>219-45-6780</td>": "219-45-6780",
            "他的号码是219-45-6780。谢谢": "219-45-6780", "番号は555-867-5309です": "555-867-5309", "on 2024-11-05 at 12:30 we sold 1,200 of item 77-120": None}
    spans = found(find_personal_data(texts(*rows)), list(rows))
    assert [[text for _, text in s] for s in spans.values()] == [[n] if n else [] for n in rows.values()]


def test_secrets_and_passed_on_constants(texts):
    # Made-up credentials.
    rows = ['KEY_A = "q8Zr4TxL09vw"\ndb_password = KEY_A', "AKIA" + "Z9" * 8, "token: short", None, "f" * 32 + "0", "see note: 12345678 apples"]
    assert found(find_secrets(texts(*rows)), rows) == {
        1: [("literal", "q8Zr4TxL09vw")], 2: [("access", rows[1])], 3: [], 4: [], 5: [("hex", rows[4])], 6: []}


def test_secrets_of_typed_and_dollar_names():
    # Made-up credentials.
    value = "q8Zr4TxL09vw"
    for text in (f'db_pwd: str = "{value}"', f"const dbPwd: string | null = '{value}'", f'val dbPwd: String? = "{value}"', f'pwd: Optional[str] = "{value}"',
                 f'var dbPwd string = "{value}"', f"$dbPwd = '{value}';", f'$env:DB_PWD = "{value}"', f"X={value}\nDB_PWD=$X", f"X='{value}'\nDB_PWD=${{X}}",
                 f"X='{value}'\nDB_PWD=\"${{X}}\"", f"$x = '{value}'; $dbPwd = $x;", f"note: pwd = {value}"):
        assert [text[s[1]:s[2]] for s in secrets_in(text)] == [value], text
    assert secrets_in("db_pwd: str = OTHER\nDB_PWD=${DB_PWD_2}\nif pwd: x == 12345678") == []


def test_secrets_in_longer_forms_of_literals():
    # Made-up credentials.
    value, phrase = "q8Zr4TxL09vw", "correct horse battery staple"
    for text in (f'db_pwd = """{value}"""', f"db_pwd = '''\n{value}\n'''", f"db_pwd: |\n  {value}\nnext: 1", f"db_pwd: >-\n    {value}",
                 f'<add key="DbPwd" value="{value}" />', f'{{"name": "DB_PWD", "value": "{value}"}}', f"- name: 'DB_PWD'\n  value: '{value}'"):
        assert [text[s[1]:s[2]] for s in secrets_in(text)] == [value], text
    for text in (f'db_pwd = "{phrase}"', f"passphrase: '{phrase}'"):
        assert [text[s[1]:s[2]] for s in secrets_in(text)] == [phrase], text
    for text in ('db_pwd = "q8Zr4" "TxL09vw"', 'db_pwd = "q8Zr4" +\n  "TxL09vw"', "db_pwd = 'q8Zr4' \\\n 'TxL09vw'"):
        (span,) = secrets_in(text)
        assert text[span[1]:span[2]].startswith("q8Zr4") and text[:span[2]].endswith("TxL09vw"), text
    for text in ('pwd = "Please enter your password"', 'title = """q8Zr4TxL09vw"""', '"pwd": "a"\n"b": "q8Zr4TxL09vw"', 'key="colour" value="q8Zr4TxL09vw"'):
        assert secrets_in(text) == [], text
    assert secrets_in("pwd = \"\"\" " * 50_000) is not None  # in linear time


def test_license_phrases_and_notices(texts):
    df = license_notices(texts("CC-BY, cc by", "Licensed under the (new) Apache License, Version 2.0", "all rights", None, "General\nPublic License x"))
    got = {r.doc_id: (r.n_words, [s.start for s in r.phrases], [s.label for s in r.notices]) for r in df.collect()}
    assert got == {1: (4, [0, 2], []), 2: (9, [], ["apache-2.0"]), 3: (2, [], []), 4: (0, [], []), 5: (4, [0], [])}


def test_license_notices_are_told_apart(texts):
    terms = "licensed under a Creative Commons Attribution{} 4.0 International License"
    rows = {terms.format(""): ["cc-by"], terms.format("-NonCommercial"): ["cc-by-nc"], terms.format("-ShareAlike"): ["cc-by-sa"],
            terms.format("-NonCommercial-ShareAlike"): ["cc-by-nc-sa"], terms.format(" Non-Commercial"): ["cc-by-nc"],
            "licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"], "licensed under the GNU Lesser General Public License version 3": [],
            "released under the, released under the, released under the": [], "released under the MIT license": ["mit"], "mit": []}
    got = {r.doc_id: [s.label for s in r.notices] for r in license_notices(texts(*rows)).collect()}
    assert got == dict(enumerate(rows.values(), 1))


def test_language_profiles(spark, texts):
    rows = [("en", "the weather was the thing that they thought about"), ("de", "das wetter ist schön und der hund schläft nicht")] * 3
    labelled = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string")
    profiles = language_profiles(labelled)
    docs = texts("that was the weather", "der hund ist nicht schön", None, "123 ...", "x")
    got = [r.lang_pred for r in identify_languages(docs, profiles).orderBy("doc_id").collect()]
    assert got[:4] == ["en", "de", "und", "und"]
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_language_of_a_long_text_is_counted_in_blocks(monkeypatch):
    rows = ["Où est-ce que   l'été?", None, "--- 12", "x", "¡Señor! " * 50]
    whole = language_id.text_vectors(rows)
    monkeypatch.setattr(language_id, "BLOCK", 7)
    assert np.abs(language_id.text_vectors(rows) - whole).max() < 1e-6
    assert whole.any(axis=1).tolist() == [True, False, False, True, True]


def test_toxic_words_are_found_in_disguise(spark, texts):
    rows = ["you are a grumblix"] * 30 + ["you are a friend"] * 100  # a made-up word of abuse
    labels = spark.createDataFrame([(i, int(i <= 30)) for i in range(1, 131)], "doc_id long, toxic int")
    lexicon = learn_lexicon(texts(*rows), labels)
    docs = texts("a GRUMBL1X!!", "а grumbl!x", "a friend", None, "")
    assert [r.score >= 0.5 for r in score_toxicity(docs, lexicon).orderBy("doc_id").collect()] == [True, True, False, False, False]
    assert [r.doc_id for r in drop_toxic(docs, lexicon).orderBy("doc_id").collect()] == [3, 4, 5]
    assert learn_lexicon(texts("a"), labels.where("false")).score("a") == 0.5


def test_longer_words_of_abuse_are_learned_beside_shorter_ones(spark, texts):
    # Made-up words of abuse; harmless texts often say "blaterm".
    rows = ["you vex"] * 30 + ["you vexhole"] * 30 + ["what a blatero"] * 30 + ["such blateros"] * 30 + ["a blaterm is what such a friend of you says"] * 200
    labels = spark.createDataFrame([(i, int(i <= 120)) for i in range(1, 321)], "doc_id long, toxic int")
    lexicon = learn_lexicon(texts(*rows), labels)
    assert [lexicon.score(t) >= 0.5 for t in ("vex", "vexhole", "blatero", "blateros", "blaterm")] == [True, True, True, True, False]


def test_lexicon_holds_every_sure_word(spark, texts):
    # Made-up words of abuse, none the beginning of another.
    words = ["".join("bdfghjkmnp"[int(d)] + "u" for d in f"{n:03}") for n in range(350)]
    labels = spark.createDataFrame([(i, int(i <= 20)) for i in range(1, 221)], "doc_id long, toxic int")
    lexicon = learn_lexicon(texts(*[" ".join(words)] * 20, *["a friend"] * 200), labels)
    assert all(lexicon.features(word) for word in words)


def test_exception_phrases_spare_their_words():
    lexicon = Lexicon([folded("trash")], ("trash can",))
    assert lexicon.features("the trash can") == {}
    assert list(lexicon.features("the trash cannot, trashy")) == [0]


def test_digest_of_no_items_is_that_of_empty_text(spark):
    assert spark.sql("select sha2('', 256)").first()[0] == hashlib.sha256(b"").hexdigest()


def test_notices_of_related_licences_are_told_apart(texts):
    terms = "You can redistribute it and/or modify it under the terms of the GNU {}General Public License."
    df = texts(terms.format(""), terms.format("Lesser "), terms.format("Affero "),
               "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
               "This is free and unencumbered software released into the public domain.", "free software for any purpose")
    found = {r["doc_id"]: {n["label"] for n in r["notices"]} for r in license_notices(df).collect()}
    assert found == {1: {"gpl"}, 2: {"lgpl"}, 3: {"agpl"}, 4: {"isc"}, 5: {"unlicense"}, 6: set()}
