"""A small corpus of edge cases. All texts, URLs and credentials are synthetic test data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row id_key text_key group count n salt n_salts kept score spans secrets ids tokens key host "
    "rule verdict content start end variant learns fingerprint suspected redacted odd.name"
).split()
SCHEMAS = {
    "documents": dict(
        doc_id="int64", text="string", lang="string", source="string", n_chars="i8"
    ),
    "labels": dict(doc_id="int64", quality="int32", toxic="int32"),
    "benchmark": dict(item_id="int64", text="string"),
    "pages": dict(page_id="int64", url="string", html="string"),
}
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ß".split()


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build a table from leading column values, null-fill the rest and add colliding columns."""
    extra = dict.fromkeys(COLLIDING_COLUMNS, "extra")
    schema = pa.schema(SCHEMAS[name] | dict.fromkeys(COLLIDING_COLUMNS, "string"))
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) | extra for row in rows], schema
    )


def make_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_text(n_words: int, seed: int) -> str:
    return " ".join(make_words(n_words, seed))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_junk_text(seed: int) -> str:
    return " ".join(f"{word.upper()}$$$" for word in make_words(40, seed))


def documents() -> list[tuple]:
    passage = make_text(60, 1)
    item_words = make_words(30, 2)
    chain_words = make_words(200, 3)
    numbered_words = [f"w{n}" for n in range(11)]
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "ONE",
            "one two",
            "one\u00a0two",
            "É é İ ſ \u212a",
        ),
        *(
            "\x00",
            "a\x00b a\x00",
            "x" * 49,
            "x" * 50,
            "x" * 51,
            "x" * 70_000,
            "ab " * 20_000,
        ),
        *(
            make_text(60_000, 4),
            f"{make_text(60_000, 4)[100_001:100_400]} tail",
            "日本語の文章" * 500,
        ),
        *(
            passage,
            passage,
            passage.upper(),
            f"é{passage}é",
            f"{make_text(80, 5)}\n{passage}\n" * 2,
        ),
        *(passage[:49], passage[7:57], f"{passage[:60]}{passage[120:180]}"),
        "same line\nsame line\n \n \nsame line \nsame line\r\n#*$%&|<> and some more words here",
        *(
            " ".join(numbered_words),
            " ".join(numbered_words[:9]),
            " ".join(numbered_words[3:]),
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(100, -1, -8)),
        *(
            " ".join(item_words[5:15]).title(),
            " ".join(item_words[5:14]),
            ", ".join(item_words * 2),
            "Zq-zq! zq",
        ),
        *(
            " ".join(item_words[:6]),
            " ".join(item_words[6:12]),
            "a lonely word",
            "null item " * 3,
        ),
        "I'll  say it's 'RE 'd'd\n\n 'tis''s 12,345 <|endoftext|>  <|endoftext|>'s \u2003x  ",
        *("ends with <|endof", "text|> and '", "s 😀 ½ ٣ \U00011de0 \x1c\x85"),
        "😀 PassWord = \"hunter2hunter2\" token=token = abcdefgh API_KEY:'abcde' apikey=abcdef",
        f"AKIA{'A1' * 8} AKIA{'A' * 15} xAKIAAKIA{'B' * 12} {'0a' * 12} {'f' * 23}",
        "to\u212aen=abcdef",
        f"\ufeffsecret: {'ab' * 16}\ufeff passwd\n=abcdefgh",
        " ".join(f"{n:032x}" for n in range(3_000)),
        *(
            apply_random_edits(make_text(100, 6), 1 + seed % 9, seed)
            for seed in range(120)
        ),
        *(
            f"{make_text(8, seed)} {passage[:200]} {make_text(8, -seed)}"
            for seed in range(200, 260)
        ),
        *[make_text(30, 7)] * 40,
    ]
    ids = random.Random(0).sample(range(-20, 900), len(texts))
    langs, sources = ["en", "de", None], ["web", None]
    rows = [(n, text, langs[n % 3], sources[n % 2]) for n, text in zip(ids, texts)]
    rows += [
        (n, make_text(60, n) if n % 4 else make_junk_text(n), "en", "web")
        for n in range(1000, 1200)
    ]
    rows += [(2000, make_text(40, 8))] * 3
    rows += [(2000, passage), (2000, make_text(40, 9)), (2001, make_text(40, 9))]
    return rows + [
        (None, passage),
        (None, passage),
        (None, None),
        (1 << 62, make_text(40, 8)),
    ]


def labels() -> list[tuple]:
    rows = [(n, int(n % 4 > 0), 0) for n in range(1000, 1200)]
    return (
        rows + rows[:9] + [(None, 1), (2000, None), (2001, 1), (2001, 0), (77_777, 1)]
    )


def benchmark() -> list[tuple]:
    item_text = make_text(30, 2)
    short_items = [
        (5, "ZQ zq"),
        (6, "lonely"),
        (7, ""),
        (8, None),
        (11, "?!"),
        (None, "null item"),
    ]
    return [
        (9, item_text),
        (9, item_text),
        (10, item_text[20:]),
        (12, "ab " * 12),
        *short_items,
    ]


def pages() -> list[tuple]:
    hosts = [
        "example.com",
        "WWW.Example.COM",
        "a.www.example.com",
        "badexample.com",
        "com",
        "",
    ]
    hosts += [
        "x.net",
        "net.org",
        "example.com:80",
        "me@example.com",
        "example.com.",
        "É.com",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/es/a?b#c",
        "/fr/#x?y",
        "?/en/",
        "/en/\n\U0010ffff",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [None, "", "example.com/en/", "://", "a?u=http://x.net/es/://"]
    urls += ["x://y.com/" + "z" * 99_999]
    bodies = [
        None,
        "",
        "<p>é</p>",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "<p>same</p>",
        "<p>same</p>",
    ]
    rows = [
        (n, url, bodies[n % 9] if n % 9 < 6 else make_text(50, n))
        for n, url in enumerate(urls)
    ]
    rows += [(500, urls[3], "twice")] * 2 + [(501, urls[3], make_text(120_000, 1))]
    return rows + [
        (None, urls[3], "twice"),
        (None, None, "alone"),
        (None, None, "alone"),
    ]


def write(output_dir: Path, empty: bool = False) -> str:
    for make_rows in (documents, labels, benchmark, pages):
        table = make_arrow_table(make_rows.__name__, [] if empty else make_rows())
        (output_dir / f"{make_rows.__name__}.parquet").mkdir()
        for part in range(3):
            shard = table.take(pa.array(range(part, len(table), 3), pa.int64()))
            pq.write_table(
                shard, output_dir / f"{make_rows.__name__}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
