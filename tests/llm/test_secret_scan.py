import hashlib
import random
import time

from hourloom.llm.secret_scan import candidates, corpus_words, features, find_secrets, with_known


def test_finds_assigned_values_and_not_long_words(spark, docs):
    rng = random.Random(9)
    rows, truth = [], set()
    for i in range(300):
        words = rng.choices(["ä long", "internationalizationwork", "some/path/to_a-module/file", "short", "notes"], k=12)
        if i % 4 == 0:  # made up for this test, as are all values here
            value = hashlib.sha1(str(i).encode()).hexdigest()
            words.insert(rng.randrange(12), f'token = "{value}"')
            text = " ".join(words)
            truth.add((i, text.index(value), text.index(value) + 40, value))
        rows.append((i, " ".join(words)))
    frame = docs([*rows, (900, None), (901, ""), (None, 'token = "' + "ab12" * 10 + '"')]).withColumnRenamed("lang", "start")
    found = candidates(frame).collect()
    texts = dict(rows)
    assert all(texts[r["id"]][r["start"] : r["end"]] == r["value"] for r in found if r["id"] is not None)
    got = {tuple(r)[:4] for r in find_secrets(frame).collect() if r["doc_id"] is not None}
    assert got == truth
    assert find_secrets(frame.limit(0)).count() == 0


def test_proposes_assigned_values_of_any_length_and_signs(spark, docs):
    # All credentials here are made up for this test.
    texts = {
        'é password = "hu$nter!2" and more': ["hu$nter!2"],
        "Password: p@ss.w0rd!, then go on.": ["p@ss.w0rd!"],
        "{'api_key': 'k-1', \"secret\": \"two words\"}": ["k-1", "two words"],
        "https://host/a?token=ab.12&user=me": ["ab.12"],
        "some/long/path/to/settings/DB_PASSWORD=x9!": ["some/long/path/to/settings/DB_", "x9!"],
        "MY_TOKEN=abcdefgh12345678": ["abcdefgh12345678"],
        'secret => "' + "Ab1$" * 3000 + '"': ["Ab1$" * 3000],
        'password = "" or short-run and token=': [],
        "x" * 30_000 + " token====================": ["x" * 30_000, "token===================="],
    }
    frame = docs(list(enumerate(texts)))
    found = sorted((r["id"], r["start"], r["end"], r["value"]) for r in candidates(frame).collect())
    expected = [(i, t.index(v), t.index(v) + len(v), v) for i, (t, values) in enumerate(texts.items()) for v in values]
    assert found == sorted(expected)
    secrets = {r["value"] for r in find_secrets(frame).collect()}
    assert {"hu$nter!2", "p@ss.w0rd!", "k-1", "two words", "ab.12", "x9!"} <= secrets


def test_tells_words_of_the_corpus_from_random_letters(spark, docs):
    key = "qwmzkrtpvxbnhgfdsljc"  # made up for this test
    rows = [(i, f"text {i} on internationalization, someone and module") for i in range(60)]
    rows += [(100 + i, f"{key} internationalization_someModule") for i in range(60)]  # copies of one text
    frame = docs([*rows, (900, None), (901, "")])
    assert {r["word"] for r in corpus_words(frame).collect()} == {"text", "internationalization", "someone", "module"}
    found = features(with_known(candidates(frame), corpus_words(frame)))
    shares = {(r["value"], round(r["word_share"], 3)) for r in found.collect()}
    assert shares == {(key, 0.0), ("internationalization", 1.0), ("internationalization_someModule", round(26 / 31, 3))}
    assert found.count() == 180


def test_rejects_harmless_values_of_credential_names(spark, docs):
    # All keys and lines here are made up for this test.
    rng = random.Random(3)
    key = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789", k=rng.randrange(16, 40)))
    harmless = ["tokens: {n}", "max_tokens = {n}", "password: required", "secret: nothing"]
    rows, keys = [], set()
    for i in range(600):
        if i % 3:
            rows.append((i, f"line {i} has " + harmless[i % 4].format(n=rng.randrange(100_000)) + " and goes on"))
        else:
            keys.add(k := key())
            rows.append((i, f"line {i} has " + rng.choice(["token = ", "password: ", "api_key="]) + k + " and goes on"))
    found = {r["value"] for r in find_secrets(docs(rows)).collect()}
    assert found <= keys and len(found) >= 0.98 * len(keys)


def test_learns_from_judged_findings(spark, docs):
    # Keys are made up for this test. Here checksums are harmless, though they look like keys.
    rows, judged = [], []
    for i in range(400):
        value, name = hashlib.sha1(str(i).encode()).hexdigest(), ("checksum", "login")[i % 2]
        text = f"é {name} {value} end"
        rows.append((i, text))
        if i < 200:
            judged.append((i, text.index(value), text.index(value) + 40, i % 2))
    labels = spark.createDataFrame([*judged, (5, 0, 1, 0), (None, 0, 1, 1)], "doc_id long, start int, end int, label int")
    found = {r["doc_id"] for r in find_secrets(docs(rows), labels=labels).collect()}
    assert found == set(range(1, 400, 2))


def test_long_rows_of_signs_are_read_once(spark, docs):
    texts = ["password: " + "." * 200_000, "password: " + ".,;" * 70_000 + "x", "token=" + "a,b=" * 50_000]
    started = time.monotonic()
    lengths = {(r["id"], r["end"] - r["start"]) for r in candidates(docs(list(enumerate(texts)))).collect()}
    assert time.monotonic() - started < 20
    assert lengths == {(1, 210_001), (2, 1)}
