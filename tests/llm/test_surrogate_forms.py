"""Forms of phone numbers and secrets that surrogates replace."""

from reelhouse.llm import surrogates


def test_national_numbers_and_prefixed_secrets_are_replaced(spark):
    # All numbers and secrets here are made up for the test.
    private = ["648-555-1250", "648.555.1250", "1-648-555-1250", "01 42 68 53 00", "020 7946 0958", "0171-2345678"]
    private += ["access_token=qwertz", "client_secret: qwertz", "DB_PASSWORD=qwertz", "x-api-key: qwertz"]
    plain = ["01-02-2024 10:30", "2024-01-02", "1.2.3", "100 200 3000", "tokens: none", "12345-678-9012-3456"]
    rows = [(i, f"see {text} there") for i, text in enumerate(private + plain)]
    found = surrogates.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert [r.replaced for r in found] == [1] * len(private) + [0] * len(plain)
    assert all(text.split("=")[-1].split(": ")[-1] not in row.text for text, row in zip(private, found))
    assert found[0].text.replace("-", ".") == found[1].text and found[0].text[4:] in found[2].text


def test_every_secret_gets_a_surrogate_of_its_own(spark):
    # Secrets and names made up for the test: without letters of the tables, and with all short forms taken.
    texts = ["password: ***", "password: 密码", "Frau Öz", "Frau O'b", *(f"token: {i}" for i in range(1, 10)), "password: ٣٤", "a 1.1.1.1 b"]
    rows = surrogates.pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert [r.replaced for r in rows] == [0] + [1] * (len(texts) - 1)
    new = [r.text for r in rows[1:]]
    assert rows[0].text == texts[0] and not set(new) & set(texts) and len(set(new)) == len(new)
    assert new[0][-1] in surrogates.SCRIPTS[r"\p{IsHan}"] and new[1].endswith("z")
