"""Contact-file staging on small files built here (made-up numbers and names)."""

from __future__ import annotations

from relaycast.operators import ingest as ig
from relaycast.operators.quality import normalize_values

SCHEMA = "import_id long, import_kind string, file_name string, line_no long, line string"


def _lines(spark, files):
    rows = []
    for import_id, kind, name, lines in files:
        for i, line in enumerate(lines, start=1):
            rows.append((import_id, kind, name, i, line))
    return spark.createDataFrame(rows, SCHEMA)


def _staged(spark, files):
    return {(r.import_id, r.row_number): r for r in ig.stage(_lines(spark, files)).collect()}


def test_malformed_file_rows(spark):
    # A header, two clean rows, a row whose fields were glued into one quoted cell,
    # and a last line with an unterminated quote.
    lines = ["MSISDN,GENDER,AGE", "255712345671,M,34", "255712345672,F,29",
             '"255746116585,M         ,39",,', "255712345674,F,41", '"255700000099,F']
    staged = _staged(spark, [(1, "BASE", "sample.csv", lines)])
    assert sorted(k[1] for k in staged) == [2, 3, 4, 5, 6]
    glued = staged[(1, 4)]
    assert glued.normalized_msisdn == "255746116585"
    assert glued.raw == {"msisdn": "255746116585", "gender": "", "age": ""}
    assert staged[(1, 6)].normalized_msisdn == "255700000099"
    assert staged[(1, 2)].raw["gender"] == "M"
    assert all(r.validation_status == "VALID" for r in staged.values())


def test_phone_number_shapes(spark):
    cases = {
        "0712345678": ("255712345678", None), "+255712345678": ("255712345678", None),
        "255712345678": ("255712345678", None), "712345678": ("255712345678", None),
        "255 712 345 678": ("255712345678", None), '"255712345678"': ("255712345678", None),
        "  0712345678  ": ("255712345678", None), "0754-123-456": ("255754123456", None),
        " 0712345678 ": ("255712345678", None), "\t0712345678\r": ("255712345678", None),
        "": (None, "EMPTY"), "abcdefg": (None, "NON_NUMERIC"), "12345": (None, "INVALID_LENGTH"),
        "2557123456789": (None, "INVALID_LENGTH"), "254712345678": (None, "INVALID_LENGTH"),
        "notanumberatall": (None, "NON_NUMERIC"), "25571234567٣": (None, "INVALID_FORMAT"),
        "012345678": ("255012345678", None),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r.raw: (r.msisdn, r.reason) for r in normalize_values(df, "v").collect()}
    for raw, want in cases.items():
        assert got[raw] == want, raw
    assert got[None] == (None, "EMPTY")


def test_formats_headers_and_mapping(spark):
    files = [
        (1, "BASE", "a.tsv", ["mpa_msisdn\tzone\tSex\tAGE", "0712345678\tCOAST\tF\t30"]),
        (2, "DND", "b.txt", ["0712345679", "0712345680"]),
        (3, "BASE", "c.csv", ["0712345681,LAKE", "0712345682,COAST"]),
        (4, "BASE", "d.csv", ["name,zone", "x,COAST"]),
        (5, "BASE", "e.csv", [" Phone_Number , Territory ,Region,region", "0712345683,X,R1,R2"]),
    ]
    fm = {r.import_id: r for r in ig.file_formats(_lines(spark, files)).collect()}
    assert fm[1].delimiter == "\t" and fm[1].has_header and fm[1].territory_column == 1
    assert fm[1].gender_column == 2 and fm[1].age_column == 3 and fm[1].commercial_region_column is None
    assert not fm[2].has_header and fm[2].msisdn_column == 0 and fm[2].territory_column is None
    assert not fm[3].has_header and fm[3].msisdn_column == 0
    assert fm[4].missing_msisdn
    assert fm[5].msisdn_column == 0 and fm[5].territory_column == 1 and fm[5].commercial_region_column == 2
    staged = _staged(spark, files)
    assert (4, 2) not in staged
    assert staged[(3, 1)].normalized_msisdn == "255712345681"
    assert staged[(1, 2)].raw == {"msisdn": "0712345678", "territory": "COAST", "gender": "F", "age": "30"}


def test_blank_lines_duplicates_and_short_rows(spark):
    lines = ["MSISDN,TERRITORY,AGE", "0712345678,COAST,30", "", "  ,  ", "+255712345678,LAKE,31",
             "abc", "12345,COAST,1", "0712345699"]
    staged = _staged(spark, [(9, "BASE", "f.csv", lines)])
    assert sorted(k[1] for k in staged) == [2, 5, 6, 7, 8]
    assert staged[(9, 2)].validation_status == "VALID"
    assert staged[(9, 5)].validation_status == "DUPLICATE" and staged[(9, 5)].rejection_reason is None
    assert staged[(9, 6)].rejection_reason == "row has 1 columns, expected at least 3"
    assert staged[(9, 7)].rejection_reason == "INVALID_LENGTH"
    assert staged[(9, 8)].validation_status == "VALID"
    summary = ig.staging_summary(ig.stage(_lines(spark, [(9, "BASE", "f.csv", lines)]))).collect()[0]
    assert (summary.total_rows, summary.valid_rows, summary.invalid_rows, summary.duplicate_rows) == (5, 2, 2, 1)


def test_commits(spark):
    lines = _lines(spark, [
        (1, "BASE", "a.csv", ["MSISDN,TERRITORY,AGE", "0712345678,,n/a", "0712345679,COAST, 41 "]),
        (2, "DND", "b.txt", ["0712345678", "0712345678", "bad"]),
        (3, "DND", "c.txt", ["0712345670"]),
    ])
    staged = ig.stage(lines)
    members = {r.customer_msisdn: r for r in ig.commit_base_versions(staged, lines).collect()}
    assert members["255712345678"].territory is None and members["255712345678"].age is None
    assert members["255712345679"].age == 41 and members["255712345679"].base_version_id == 1
    dnd = spark.createDataFrame([(7, "national_register", 4, "255700000001", True)],
                                "dnd_list_id long, list_name string, list_version int, customer_msisdn string, "
                                "is_active boolean")
    rows = sorted(tuple(r) for r in ig.commit_dnd_lists(staged, lines, dnd).collect())
    assert rows == [(2, "national_register", 5, "255712345678", True),
                    (3, "national_register", 6, "255712345670", True)]
    impact = {r.import_id: (r.valid_rows, r.dnd_impact_count)
              for r in ig.dnd_impact(staged, dnd.union(spark.createDataFrame(
                  [(8, "x", 1, "255712345679", True), (9, "y", 1, "255712345679", True)], dnd.schema))).collect()}
    assert impact[1] == (2, 1)


def test_duplicate_files_and_inventory(spark):
    lines = _lines(spark, [
        (1, "BASE", "a.csv", ["MSISDN", "0712345678"]),
        (2, "BASE", "b.CSV", ["MSISDN", "0712345678"]),
        (3, "BASE", "c", ["MSISDN", "0712345678\r"]),
        (4, "DND", "d.txt", ["  ", "0712345678"]),
    ])
    dup = {r.import_id: r for r in ig.duplicate_files(lines).collect()}
    import hashlib

    assert dup[1].content_hash == hashlib.sha256(b"MSISDN\n0712345678").hexdigest()
    assert dup[1].duplicate_of is None and dup[2].duplicate_of == 1 and dup[3].duplicate_of is None
    inv = {r.import_id: r for r in ig.landing_inventory(lines).collect()}
    assert inv[2].format == "CSV" and inv[3].format == "" and inv[1].bytes == 7 + 11
    assert inv[4].blank_lines == 1 and inv[4].lines == 2


def test_zone_distribution_and_samples(spark):
    body = [f"07123456{i:02d},{z}" for i, z in enumerate(["COAST"] * 3 + ["coast"] * 2 + [""] + ["LAKE"])]
    lines = _lines(spark, [(1, "BASE", "a.csv", ["MSISDN,ZONE"] + body + ["bad,COAST"])])
    staged = ig.stage(lines)
    dist = [(r.zone, r.row_count, r.rank_in_import) for r in
            ig.zone_distribution(staged).orderBy("rank_in_import").collect()]
    assert dist == [("COAST", 3, 1), ("coast", 2, 2), ("(unspecified)", 1, 3), ("LAKE", 1, 4)]
    samples = ig.preview_samples(staged, per_sample=2).collect()
    assert sorted((r.sample, r.row_number) for r in samples) == [("rejected", 9), ("valid", 2), ("valid", 3)]
