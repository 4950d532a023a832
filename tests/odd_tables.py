"""Small edge-case datasets for every table. All names, numbers and corrupt records are synthetic."""

import gzip
import json
import math
import random
from datetime import datetime, timedelta
from itertools import product

LONG_TEXT = "lorem ipsum " * 3500 + "end"
START = datetime(2019, 1, 1)


def build_tables():
    lines = [
        (name, 3 * index - 4, text)
        for name, texts in build_lake_files().items()
        for index, text in enumerate(texts)
    ]
    values = [
        (name, index * 2, *pair)
        for name, pairs in extracts().items()
        for index, pair in enumerate(pairs)
    ]
    random.Random(1).shuffle(lines)
    random.Random(2).shuffle(values)
    catalog_names = [name for name in build_lake_files() if name != "unlisted"]
    result_files = [
        "quotes_result.json",
        "TYPES_result.json",
        "gone_result.json",
        "_result.json",
        "dates_result.json.tmp",
    ]
    return {
        "lake_lines": lines,
        "lake_catalog": [
            (name, None)
            for name in [
                *catalog_names,
                "\u00a0types ",
                "types",
                "absent",
                "",
                " ",
                None,
            ]
        ],
        "finished_files": [(name, START) for name in result_files],
        "lake_uploads": build_uploads(),
        "column_values": values,
        "column_manifests": manifests(),
        "column_labels": labels(),
        "manual_labels": manual_labels(),
        "vocabulary_sources": VOCABULARY_SOURCES,
        "lexicon_terms": LEXICON,
        "keyword_rules": KEYWORDS,
        "service_requests": service_requests(),
        "embeddings": embeddings(),
    }


def build_lake_files():
    cells = [
        *[
            "7",
            "-7",
            "007",
            "9999999999",
            "12345678901",
            " 7\u3000",
            "+5",
            "2,300",
            "\u0663",
            "-",
            "-0",
        ],
        *["1.5", "0.00", "-1.5", ".5", "5.", "1e5", "\x1c2.50\x85"],
        *[
            "No Data",
            " No Data",
            "no data",
            " ",
            "\u200b",
            "a",
            "a ",
            "A",
            "é",
            "\uffee",
            "😀",
            "😀😀",
            "\x00",
            LONG_TEXT,
        ],
    ]
    dates = [
        *[
            "23:59",
            "08:15:30",
            "24:00",
            "8:15",
            "03/17/2019",
            "99/99/2019",
            "3/7/2019",
            "3/7/19",
            "2019-03-17",
        ],
        *[
            "01/01/2019 12:00:00 AM",
            "01/01/2019 12:30 PM",
            "01/01/2019 11:00:00 AM",
            "01/01/2019 13:00:00 PM",
        ],
        *[
            "01/01/2019 23:59",
            "01/01/2019  23:59",
            "01/01/2019 01:00 pm",
            "01/01/20190",
            "2019-03-17T08:15",
            " 00:00 ",
        ],
    ]
    codes = [f"C{number:03d}x" for number in range(40)]
    return {
        "types": [
            "value\tplace",
            *[f"{cell}\t{index % 3}" for index, cell in enumerate(cells)],
            "\t",
            "\t",
        ],
        "dates": [
            "when\tnew year",
            *[f"{date}\t{date if date.startswith('01/') else ''}" for date in dates],
        ],
        "quotes": [
            *["", 'a\t"b"\t', '"a"\tb\t""', '"x\ty"\t"say ""hi"""\tz'],
            *['"ab"c"d\te"f\t\\"', 'p\t q"\t"open\tto the end'],
            *['""""\t"""x"\t"', f'"{LONG_TEXT}"\t"' + '""' * 20_000 + '"\t.'],
            *["a\tb\t\textra", "", "x\ty\tz", '"x"\ty\tz\t1'],
        ],
        "short": ["one\ttwo\t two \t", "1\t2\t3\t4", "1", "1\t\t\t", "5\t6\t7\t8\t9"],
        "header only": ["ZIP\tBorough", "", "ZIP\tBorough"],
        "a/b=c.d%41": [" borough\tzip\tZip", "x\t1\t2"],
        "blank": ["", ""],
        "late header": [*[""] * 20, "name", "x"],
        "unlisted": ["gaps", "No Data", "No Data", "5"],
        "close": [
            "id\treal\tsame",
            *[
                f"{9_999_999_990 + n % 7}\t4000000000.{n % 4 * 25:02d}\t0.1"
                for n in range(30)
            ],
        ],
        "outliers": [
            "on the limit\tbeyond",
            *["1\t9999999990"] * 9,
            "11\t9999999990.0",
            *["x\t9999999990"] * 9,
            "\t9999999999",
        ],
        "parent": ["code", *codes],
        "parent copy": ["code\tagain", *[f"{code}\t {code}" for code in codes]],
        **{
            f"gaps {n}": [
                "size\tday",
                *["1\t01/01/2019"] * 3,
                f" N/A\t{'n/a' if n else '?'}",
                "<5\t",
            ]
            for n in range(3)
        },
        "nine": ["code", *codes[:9]],
        "child": [
            "most\ttoo few",
            *[
                f"{codes[n % 10] if n % 10 < 9 else 'new'}\t{codes[n] if n < 16 else n * 'k'}"
                for n in range(20)
            ],
        ],
        "depends": [
            "zip\tborough\tnearly\tfixed",
            *[
                f"{n % 8}\t{n % 4}\t{n % 2 if n > 1 else 7}\t{n == 0}"
                for n in range(40)
            ],
        ],
        "pairs": [
            "a\tb\tc",
            *[f"{a}\t{b}\t{(a + b) % 4}" for a, b in product(range(4), repeat=2)],
        ],
        "triples": [
            "a\tb\tc\td",
            *[f"{a}\t{b}\t{c}\t{a ^ b ^ c}" for a, b, c in product(range(2), repeat=3)],
        ],
        "four": ["a\tb\tc\td", *["\t".join(bits) for bits in product("01", repeat=4)]],
        "glued": ["a\tb", "x\t", "\tx", "x\tx", "\t"],
        "complaints": [
            "Borough\tx\tComplaint Type\tBorough",
            'BRONX\t"\tNoise"\tQUEENS',
            "BRONX",
            "bronx \t\tNoise\t",
            "BRONX",
        ],
    }


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfghklmnprtvw", k=9)) for _ in range(count)]


def extracts():
    patterns = [
        *[
            "HTTPS://Example.org/a",
            "http://",
            "http://#",
            "www.example.org",
            "(212) 555-0100",
            "+1\u00a0212.555.0100",
        ],
        *[
            "2125550100999",
            "(40.7, -73.9)",
            "(-33.9, 18.4)",
            "(4\u20287, 1)",
            "(1,, 2))",
            "(" + "1" * 40_000,
        ],
        *["R4-CONDOMINIUM", "D75", "a1", "10001", "10001-0000", "100010000"],
        *["00000", "12345 main st", "\u0661\u0662\u0663\u0664\u0665"],
    ]
    phrases = [
        *[
            "BROOKLYN",
            " brooklyn",
            "street",
            "park avenue",
            "University High School",
            "main st.",
            "12 main st",
        ],
        *[
            "a recreation center",
            "recreation  center",
            "st st",
            "main\tst",
            LONG_TEXT + " park",
            "ÉCRU",
        ],
    ]
    edge_cases = [
        "",
        None,
        " ",
        "\t",
        'say "hi"',
        '"',
        "a,b",
        "back\\slash\\",
        "#1",
        "\ufeffmark",
        "line\nbreak",
        "北京",
        "\x00",
    ]
    misspellings = [
        *[
            "brooklin",
            "brokolyn",
            "booklyn",
            "brooklynnn",
            "brxxxlyn",
            "écrue",
            "redxx",
            "😀😀red",
            "reds",
            "silvre",
        ],
        *[
            "Brooklin ",
            "brooklan",
            "brookla",
            "rookla",
            "brook1in",
            "a" * 300,
            "a" * 299,
            "a" * 150 + "b" + "a" * 149,
        ],
    ]
    vocabulary = words(0, 130)
    values_by_file = {
        "1aaa.Mixed.txt.gz": patterns,
        "aaaa.Street_Address.txt.gz": phrases,
        "bb b+%41=/.Contact_No..txt.gz": edge_cases,
        "cccc.O'Clock.txt.gz": misspellings,
        "dddd.Owner_Last_Name.txt.gz": ["Ann Bell", "Cy Dorn", "red"],
        "2ddd.Business.txt.gz": ["Acme Llc", "Ann Bell"],
        "eeee.Cross_Street.txt.gz": ["elm st", "elm", "brooklyn"],
        "no dots": [None],
        **{
            f"f{step:03d}.Edition.txt.gz": vocabulary[step * 4 : step * 4 + 36]
            for step in range(12)
        },
        "gggg.Copy.txt.gz": [f" {word.upper()}" for word in vocabulary[:36]] + [""],
        "hhhh.Apart.txt.gz": vocabulary[49:85],
        "iiii.Small.txt.gz": vocabulary[100:129],
        "jjjj.Small.txt.gz": vocabulary[100:129],
    }
    counts = [None, 3, 5_000_000_000, 1, 3]
    weighted = {
        name: [(text, counts[index % 5]) for index, text in enumerate(cells)]
        for name, cells in values_by_file.items()
    }
    return {
        **weighted,
        "kkkk.Zero.txt.gz": [("red", 0), ("nothing", 0)],
        "llll.Tie.txt.gz": [("red", 2), ("brooklyn", 2)],
    }


def manifests():
    names = [name for name in extracts() if name != "llll.Tie.txt.gz"]
    return [
        ("all.txt", ", ".join(f"'{name}'" for name in names) + ","),
        (
            "odd.txt",
            "'1aaa.Mixed.txt.gz',,'',' .x.txt.gz','a..txt.gz','a.b.c.txt.gz','a.b.csv',__import__('os')",
        ),
        ("none.txt", ""),
    ]


def labels():
    rows = [
        ("'1aaa.Mixed.txt.gz'", "zip_code"),
        ("1aaa.Mixed.txt.gz'", "website"),
        ("aaaa.Street_Address.txt.gz", "address"),
        ("cccc.OClock.txt.gz", "street name"),
        ("dddd.Owner_Last_Name.txt.gz", "person_name"),
        ("2ddd.Business.txt.gz", "business_name"),
        ("eeee.Cross_Street.txt.gz", "street_name"),
        ("kkkk.Zero.txt.gz", None),
        ("kkkk.Zero.txt.gz", "color"),
        (" llll.Tie.txt.gz", "color"),
        (None, "city"),
        *[
            (f"f{step:03d}.Edition.txt.gz", "other" if step == 3 else "city")
            for step in range(12)
        ],
    ]
    return [(index - 3, *row) for index, row in enumerate(rows)][::-1]


def manual_labels():
    valid_json = json.dumps(
        {
            "manual_labels": [
                {"semantic_type": name} for name in ("zip code", "website", "zip_code")
            ]
        }
    )
    payloads = [
        *[valid_json, f" {valid_json}\n", '{"column_name": 5, "manual_labels": []}'],
        *[
            valid_json[:-1],
            valid_json + " x",
            valid_json + "]",
            f"[{valid_json}]",
            valid_json + valid_json,
        ],
        *[
            "",
            "null",
            "{}",
            '{"manual_labels": null}',
            '{"manual_labels": {"semantic_type": "city"}}',
        ],
        *[
            '{"manual_labels": ["city"]}',
            '{"manual_labels": [null]}',
            valid_json.replace('"', "'"),
        ],
        '{"column_name": {"a": [1]}, "manual_labels": [{}, {"semantic_type": 5}, {"semantic_type": "City"}]}',
        '{"manual_labels": [{"semantic_type": "city"}, 5]}',
        '{"manual_labels": [{"semantic_type": "city", "note": [1]}, {"semantic_type": null}]}',
        '{"manual_labels": [[]]}',
        '{"manual_labels": ""}',
    ]
    documents = [
        (f"{name}_manual_result.json", payload)
        for name, payload in zip(extracts(), payloads)
    ]
    return [*documents, ("stray.json", valid_json)]


VOCABULARY_SOURCES = [
    *[("f000.Edition.txt.gz", "city")] * 2,
    ("eeee.Cross_Street.txt.gz", "street_name"),
    ("eeee.Cross_Street.txt.gz", "neighborhood"),
    ("2ddd.Business.txt.gz", "business_name"),
    ("hhhh.Apart.txt.gz", "color"),
    ("no dots", "color"),
    ("absent.Column.txt.gz", "color"),
]

LEXICON = [
    *[
        ("Brooklyn", "city", 0),
        ("brooklyn", "borough", 5),
        ("brooklyn", "borough", 5),
        ("street", "location_type", 9),
    ],
    *[
        ("d75", "school_level", 2),
        ("red", "color", 10),
        ("red", "car_make", 10),
        ("écru", "color", -(2**31)),
    ],
    *[
        ("silver", "color", 10),
        ("silvex", "city", 0),
        ("unused ", "city", 0),
        ("-", "subject_in_school", 1),
    ],
]

KEYWORDS = [
    *[
        ("park", "park_playground", 1),
        ("Recreation Center", "park_playground", 1),
        ("university", "college_name", 2),
    ],
    *[
        ("high school", "school_name", 3),
        ("school", "school_name", 3),
        ("school", "college_name", 3),
    ],
    *[
        ("avenue", "street_name", 4),
        ("st", "street_name", 4),
        ("ST", "street_name", 7),
        ("street", "street_name", 4),
    ],
    ("never", "school_name", 3),
]


def make_service_request(
    key,
    created_date,
    *,
    year=None,
    kind="Noise",
    zip_code="10001",
    borough="BRONX",
    received=START,
):
    return (
        key,
        year,
        created_date,
        None,
        "ZZA",
        kind,
        None,
        zip_code,
        "1 Elm St",
        borough,
        "40.5",
        "-73.9",
        received,
    )


def service_requests():
    rng = random.Random(3)
    complaint_types = [
        "Noise",
        "Noise",
        "noise",
        "Noise ",
        "",
        None,
        'Café, "late"',
        "噪音",
        "Heat",
        "Rats",
    ]
    zip_codes = [
        "10000",
        "10001",
        "10292",
        "10293",
        "10001-1234",
        " 10001",
        "00000",
        "1000",
        None,
        *map(str, range(10010, 10016)),
    ]
    boroughs = [
        "BRONX",
        "BRONX",
        "QUEENS",
        "MANHATTAN",
        "STATEN ISLAND",
        " bronx\u00a0",
        "queenſ",
        "Not Given",
        "",
        None,
    ]
    rows = []
    for key in range(700):
        year = rng.choice([2004, 2005, 2009, 2010, 2011, 2013, 2018, 2019])
        created_date = datetime(year, rng.choice([1, 12]), rng.choice([1, 31]))
        location = {"zip_code": rng.choice(zip_codes), "borough": rng.choice(boroughs)}
        received = created_date + timedelta(
            days=rng.choice([0, 7, 8]), hours=23, seconds=key
        )
        rows.append(
            make_service_request(
                key % 500,
                f"{created_date:%m/%d/%Y} 01:00:00 PM",
                year=year if year < 2010 else None,
                kind=rng.choice(complaint_types),
                received=received,
                **location,
            )
        )
    dates = [
        *[
            None,
            "",
            "No Data",
            "02/30/2012",
            "02/29/2012",
            "99/99/2012",
            "1/2/2012",
            "a/b/2012/c d",
            "01/02/12",
        ],
        *[" 01/02/2012", "01/02/2012T", "01/02/2012\t1", "2012-01-02"],
        *["01/01/1900", "12/31/1899", "//0007", "01/02/\u0662\u0660\u0661\u0662"],
    ]
    rows += [
        make_service_request(1000 + index, date) for index, date in enumerate(dates)
    ]
    rows += [
        make_service_request(2000, "06/01/2015", year=2006),
        make_service_request(2001, None, year=2020),
    ]
    rows += [
        make_service_request(
            3000, "07/04/2011", received=datetime(2011, 7, 4) + timedelta(days=delay)
        )
        for delay in range(9, 2, -1)
    ]
    return rows + rows[:40] + rows[700:703]


def gzip_bytes(content):
    return gzip.compress(content, mtime=0)


def build_uploads():
    valid_gzip = gzip_bytes(b"value\tplace\tvalue\r\n1\tx\t2\r\n\r\n2\rNo Data\ty")
    archives = [
        ("types.tsv.gz", 1, gzip_bytes(b"old\n1\n")),
        ("types.tsv.gz", 2, gzip_bytes(b"tied\n1\n")),
        ("types.tsv.gz", 2, valid_gzip),
        ("types.tsv.gz", 3, valid_gzip[:-1]),
        ("dates.v2.tsv.gz", 5, gzip_bytes(b" when \tadded\n")),
        ("dates.tsv.gz", 4, valid_gzip),
        ("blank", 1, valid_gzip),
        (
            "members.tsv.gz",
            1,
            gzip_bytes(b"caf\xc3")
            + gzip_bytes(b"")
            + gzip_bytes(b"\xa9\na\xe2\x80\xa8b\x0cc\n"),
        ),
        (
            "large.tsv.gz",
            1,
            gzip_bytes(
                b"\xef\xbb\xbfn\ttext\r\n"
                + b"".join(b"%d\t%s\r\n" % (n, b"x" * 999) for n in range(2500))
            ),
        ),
        ("checksum.tsv.gz", 1, valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]),
        ("padded.tsv.gz", 1, valid_gzip + bytes(4)),
        ("plain.tsv.gz", 1, b"a\tb\n"),
        ("nothing.tsv.gz", 1, b""),
        ("latin.tsv.gz", 1, gzip_bytes(b"a\ncaf\xe9\n")),
        ("cut letter.tsv.gz", 1, gzip_bytes(b"a\ncaf\xc3")),
        ("no text.tsv.gz", 1, gzip_bytes(b"")),
        ("line ends.tsv.gz", 1, gzip_bytes(b"\r\n\n\r")),
    ]
    return [
        (2**33 + index, name, START + timedelta(days=day), data)
        for index, (name, day, data) in enumerate(archives)
    ]


def embeddings():
    vectors = [
        *[
            ([1, 0, 0], 0),
            ([1, 0, 0], 0),
            ([0.5, 2, 0], 1),
            ([2, 0, 0], 2),
            ([0.25, 1, 3], 3),
            ([1, 1, 1], None),
        ],
        *[([1, 2, 3], 4), ([-1, -2, -3], 4), ([0, 0, 0], 1)],
        *[([1, None, 1], 1), ([1, math.nan, 1], 1), ([math.inf, 1, 1], 1)],
        *[([1, 2], 5), ([], 5), (None, 5)],
    ]
    return [(index, *pair) for index, pair in enumerate(vectors)]
