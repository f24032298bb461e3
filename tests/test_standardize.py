from firmmatch.functions import standardize as N


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(df["v"]).alias("o")).collect()]


def test_names(spark):
    got = _one(spark, N.name_key, ["The Acme Co., Inc.", "Acme Co Ltd LLC", "Inc", "Acme L.L.C.", "Joe's Café", "!!!", None, "Ωμέγα Α.Ε.", "İstanbul  Tools\t"])
    assert got == ["acme", "acme co", "inc", "acme l l c", "joe s caf", "", "", "", "stanbul tools"]


def test_addresses(spark):
    got = _one(spark, N.address_key, ["10 Oak Street, Suite #4", "1 Street Street", "5 North Broadway", None, "  200 NORTHWEST  Parkway "])
    assert got == ["10 oak st ste 4", "1 st street", "5 north broadway", "", "200 nw pkwy"]


def test_zips_and_phones(spark):
    assert _one(spark, N.zip_key, ["02134-1234", "2134", "n/a", "", "00000", None]) == ["02134", "2134", None, None, "00000", None]
    assert _one(spark, N.phone_key, ["+1 (212) 555-0100", "212-555-0100 x12", "000-000-0000", "none"]) == [
        "2125550100",
        "2555010012",
        "0000000000",
        None,
    ]


def test_domains(spark):
    got = _one(spark, N.domain_key, ["HTTPS://WWW.Acme.example/a?b", "shop.acme.example:8080", "http://", "none", "  www.x.example#top ", None])
    assert got == ["acme.example", "shop.acme.example:8080", None, "none", "x.example", None]


def test_locality_keeps_tabs_and_nbsp(spark):
    assert _one(spark, N.city_key, [" Ashcombe Falls ", "Ashcombe Falls\t", "", "N/A"]) == ["ashcombe falls", "ashcombe falls\t", None, "n/a"]
    assert _one(spark, N.state_key, [" ga", " GA"]) == ["GA", " GA"]


def test_street_numbers_and_phone_display(spark):
    assert _one(spark, N.street_number, ["12b oak st", "po box 9", "", "007 x"]) == ["12", None, None, "007"]
    assert _one(spark, N.display_phone, ["212.555.0100", "1-212-555-0100", "212-555-0100 x12", None]) == [
        "(212) 555-0100",
        "1-212-555-0100",
        "212-555-0100 x12",
        None,
    ]


def test_record_keys_never_truncate(spark):
    df = spark.createDataFrame([("list_a", 7), ("list_a", 1200), ("x", 100)], "f string, r long")
    assert [r[0] for r in df.select(N.record_key("f", "r")).collect()] == ["list_a-007", "list_a-1200", "x-100"]


def test_joined_address(spark):
    df = spark.createDataFrame([("1 Oak St", "", None), (None, " ", "Ste 4"), (None, None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(N.joined_address("a", "b", "c")).collect()]
    assert got == ["1 Oak St", "Ste 4", ""]
