"""Generators for a small crawl dataset of edge cases. All data, including deliberately corrupted text, is synthetic.

Values are sampled from short lists so that ties, duplicate keys and nulls often occur together.
"""

import gzip
import json
from random import Random

from tests.brute_force.text import url_key
from tests.support.tables import at

HOSTS = (
    "a.example",
    "b.example.org",
    "c_d.example.net",
    "ads.e.example",
    "f.parked.example",
    "g.test",
)
PATHS = (
    "",
    "/",
    "/news/1",
    "/news/1/",
    "/News/1",
    "/docs/a/b.html",
    "/é/😀",
    "/shop/x.pdf",
    "/a/../b",
    "/a+b(c)",
    "//",
)
QUERIES = (
    "",
    "",
    "?b=2&a=1",
    "?a=1&b=2&utm_x=1",
    "?ref=z&&ref",
    "?refer=1&UTM_a=1",
    "?",
    "#top?a=1",
    "?q=😀&q=～",
)
INVALID_URLS = (
    None,
    "",
    "  ",
    "a.example/news",
    "ftp://a.example/",
    "https://localhost/",
    "https://a.example:/",
    "https://a.example:8x/",
    "https://user@a.example/",
    "https://é.example/",
    "https://a.example/a b",
    "https://a.example/\n",
    "\thttps://a.example/",
    "httpſ://a.example/",
    "https://a.example/" + "é" * 2031,
)
EDGE_CASE_URLS = (
    "https://a.example/" + "😀" * 2030,
    "http://a.example:443",
    "https://a.example:0443/",
    "http://.",
    "http://a.b?/",
)

HREFS = (
    "/news/1",
    " b.html ",
    "../x/./y/..",
    "../../../up?z=/../1",
    ".",
    "?page=2&amp;a=1&amp;amp;b",
    "//B.example.org",
    "//b.example.org/p/../q",
    "HTTP://C_D.example.net:80/docs/a/b.html#c",
    "https://g.test/?x=>",
    "https://a.example",
    "#top",
    "",
    "mailto:x@a.example",
    "https:relative",
    "1:2",
    "has space",
)
MARKUP = (
    "<p>one  two\t&amp;lt; &nbsp;&copy; three</p>",
    "<title>First &quot;title&quot;</title>",
    "<TITLE id=t> </TITLE>",
    "<H1 class='x'>Big <b>é😀</b>\nnews</H1 >",
    "<h1>never closed",
    "<h10>no heading</h10><navigation>kept</navigation>",
    "</HEAD>",
    "<nav><a href='/menu'>Menu</a></nav>",
    "<style>p > b {}</style>",
    "<script>var a = '</p><a href=\"/in-script\"><!--';</script>",
    "<!-- <script> <a href='/in-comment'> <meta name='a' content='b'> -->",
    "a < b c\x0b",
    '<meta name="Generator" content="WordPress 6">',
    "<META content='a &amp;amp; \"b\" > c' PROPERTY='OG:Title'/>",
    "<meta name='' property='p' content=''><meta name=bare content='x'><meta name='lonely'>",
    "<meta data-name='no' content=\"name='inner'\" property = \"p\"><metadata name='a' content='b'>",
    "<a name='x'><a href=/unquoted><abbr href='/no'><a data-href='/no' title=\"href='/no'\" HREF='/yes'>",
    "<link href='/WP-CONTENT/a.css'>/wp-includes/ /wp-json",
    "/wp-İncludes/",
)
JSON_LD = (
    '{"@type": "Article", "name": 5, "headline": "H", "datePublished": "2025-03-01"}',
    '[{"@type": ["A", "B"], "name": ""}, 3, [{"name": "deep"}], {"@type": [1, "B"], "datePublished": 7}, {}, null]',
    '{"name": "outer", "@graph": [{"@type": [], "name": "é\\u0041"}, "text"]}',
    '{"@type": {"a": 1}, "@graph": {"name": "no array"}, "name": "first", "name": "second"}',
    '{"@graph": []}',
    '"just text"',
    "null",
    '{"name": "cut',
    '{"name": "a"} trailing',
    "{'name': 'single'}",
    "",
)
TRUNCATED_ENDINGS = (
    *[""] * 3,
    "<a href='/cut",
    "<a href='/cut'",
    "<script",
    "<nav>menu",
    "<!-- <a href='/x'>",
    "<meta name='a' content='b'",
)


def random_url(random: Random) -> str | None:
    if random.random() < 0.15:
        return random.choice(INVALID_URLS + EDGE_CASE_URLS)
    origin = random.choice(
        ["https://{}"] * 5
        + ["HTTPS://{}:443", " https://{}", "http://{}:80", "https://{}:8080"]
    )
    host = random.choice(HOSTS[:1] * 3 + HOSTS)
    return (
        origin.format(random.choice([host, host.upper()]))
        + random.choice(PATHS)
        + random.choice(QUERIES)
    )


def random_page(random: Random) -> str | None:
    if random.random() < 0.4:
        return random.choice([None, "", "<p>same</p>", "<p>same</p>", "<p>Same</p>"])
    script_templates = [
        '<script type="application/ld+json">{}</script>',
        "<SCRIPT TYPE='Application/LD+JSON'>{}</SCRIPT>",
    ]
    script_template = random.choice(script_templates)
    fragments = [
        *random.choices(MARKUP, k=5),
        *(f'<a href="{href}">x</a>' for href in random.choices(HREFS, k=3)),
        *map(script_template.format, random.choices(JSON_LD, k=random.randrange(3))),
    ]
    random.shuffle(fragments)
    opening_tag = random.choice(
        ['<html lang="EN-gb">', "<HTML xml:lang='x' LANG=''>", "<html lang=de>", ""]
    )
    return opening_tag + "".join(fragments) + random.choice(TRUNCATED_ENDINGS)


def random_day(random: Random):
    return at(
        days=random.choice([-1, 0, 0, 6, 7, 30]), microseconds=random.choice([0, 0, -1])
    )


def shuffle_with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    """Duplicate every seventh row and return all rows in random order."""
    return random.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def page_fetches(random: Random) -> list[dict]:
    rows = [
        {
            "fetch_id": fetch_id,
            "execution_id": random.choice([1, 1, 2, 3, 4, 999]),
            "domain": random.choice([*HOSTS[:3], "A.example", "", None]),
            "url": random_url(random),
            "hidden": random.choice([True, False, False, None]),
            "fetched_at": (
                random_day(random)
                if fetch_id % 2
                else at(minutes=random.randrange(0, 60, 5))
            ),
            "ip": random.choice(["10.0.0.1", "10.0.0.2", "10.0.0.9", None]),
            "status": random.choice([200] * 8 + [403, 429, 500, None]),
            "duration_ms": random.choice(
                [None, 0, 5, 5, 2**31 - 1, random.randrange(900)]
            ),
            "content_type": random.choice([None, "text/html"]),
            "html": random_page(random),
        }
        for fetch_id in range(-5, 500)
    ]
    return shuffle_with_duplicates(random, rows)


def stored_pages(random: Random) -> list[dict]:
    keys = sorted({url_key(random_url(random)) for _ in range(90)} - {None}) + [
        "no url",
        "HTTPS://A.example/",
        "",
    ]
    return [
        {
            "url_key": key,
            "fetch_id": random.choice([-100, 10**6]),
            "domain": random.choice([*HOSTS, None]),
            "hidden": random.choice([True, False, None]),
            "fetched_at": random_day(random),
            "html": random_page(random),
        }
        for key in keys
    ]


def url_lists(random: Random) -> list[dict]:
    templates = [
        "{},d,true",
        "{},,",
        "{},d, FALSE \r",
        '"{}","a,""b""","True"',
        '"{},""",,""',
    ]
    templates += ["{},d", "{},d,true,", "{},d,yes"]
    templates += [
        '{},d"e,',
        '{},"d" ,',
        '"{},d,true',
        "{},d,\r\r",
        "{},d,\ttrue",
        "#{},d,",
        "{},\\,",
    ]
    non_data_lines = [None, "", "  ", "\r", "\t", "url,domain,hidden", ",,"]
    return [
        {
            "list_id": i // 50,
            "line_no": i % 50 + 1,
            "execution_id": i // 100,
            "csv_line": (
                random.choice(templates).format(random_url(random))
                if i % 9
                else random.choice(non_data_lines)
            ),
        }
        for i in range(250)
    ]


def some_robots_file(random: Random) -> str:
    agents = [
        "User-agent: *",
        "user-agent:QuillFetch # ours",
        "USER-AGENT:\tother",
        "User-agent: *",
        "User-agent:",
    ]
    path_patterns = [
        "",
        *"/ /news /news/1$ /*.pdf$ /*a*b * /é /a+b( /$ /do$cs /**?*=1$ $ /news".split(),
    ]
    other_lines = [
        "",
        "# comment",
        "Crawl-delay: 5",
        "Disallow /x",
        "Sitemap:",
        "Allow#: /",
    ]
    lines = [
        random.choice(
            [
                random.choice(agents),
                f"{random.choice(['Allow', 'Disallow', ' disallow '])}: {random.choice(path_patterns)}",
                f"{random.choice(['Allow', 'Disallow'])}:{random.choice(path_patterns)}\t#why: not",
                random.choice(
                    [
                        *other_lines,
                        f"Sitemap: https://a.example/map{random.randrange(12)}.xml",
                    ]
                ),
            ]
        )
        for _ in range(24)
    ]
    return random.choice(["", "\N{BYTE ORDER MARK}"]) + random.choice(
        ["\n", "\r\n"]
    ).join(lines)


def some_sitemap(random: Random) -> str:
    def random_entry() -> str:
        url = random_url(random) or ""
        escaped_url = url.replace("&", "&amp;")
        loc = random.choice(
            [
                f"<loc>\n {escaped_url}</loc>",
                f"<s:loc><![CDATA[{url}]]><!-- c --></s:loc>",
            ]
        )
        lastmod = random.choice(
            [
                "2025-03-01",
                "2024-02-29T23:00:00-05:00",
                "2025-02-30",
                "0000-00-00",
                "2025-3-1",
                "",
            ]
        )
        priority = random.choice(
            ["0.5", "1", "0", "1.01", "-0.2", "1e-1", "NaN", " 0.80 ", "0,5"]
        )
        return random.choice(
            [
                f"<url>{loc}<lastmod>{lastmod}</lastmod><priority>{priority}</priority><loc>second</loc></url>",
                f"<url><image:image><image:loc>https://a.example/i.png</image:loc></image:image>{loc}</url>",
                f"<sitemap><loc>https://a.example/map{random.randrange(16)}.xml</loc></sitemap>",
                random.choice(
                    [
                        "<url/>",
                        f"<!-- <url>{url[:9]}</url> -->",
                        f"<other><url>{loc}</url></other>",
                    ]
                ),
            ]
        )

    prolog = '<?xml version="1.0" encoding="UTF-8"?>'
    valid_templates = [
        "<urlset>{}</urlset>",
        prolog + '<sitemapindex xmlns="urn:x">{}</sitemapindex>\n',
    ]
    invalid_templates = [
        "<urlset>{}",
        "<html>{}</html>",
        "<urlset>{}&nbsp;</urlset>",
        "<urlset>{}</urlset>junk",
        "Not found",
        "",
    ]
    return random.choice(valid_templates * 6 + invalid_templates).format(
        "".join(random_entry() for _ in range(random.randrange(12)))
    )


def some_api_answer(random: Random) -> str:
    timestamps = ["2025-03-01T10:00:00", "2025-03-02T00:00:00"]
    timestamps += ["0000-00-00T00:00:00", "2025-02-30T10:00:00", "2025-03-01", 5]
    fields = {
        "id": [1, 2, 3, 3, -4, 2**40, "5", 1.5, True, None],
        "link": ["https://a.example/?p=1", 7, None],
        "date_gmt": timestamps,
        "modified_gmt": timestamps,
        "status": ["publish", "", ["draft"]],
        "title": [{"rendered": "A &amp; <b>é</b>"}, {"rendered": 1}, "bare", []],
        "content": [{"rendered": f"<p>{random.random()}</p>", "protected": False}, {}],
    }
    posts = [
        {
            key: random.choice(values)
            for key, values in fields.items()
            if random.random() < 0.9
        }
        for _ in range(4)
    ]
    text = json.dumps(posts + random.choice([[], [None], [3, "x", [posts[0]]]]))
    return random.choice(
        [text] * 6 + [text[:-1], text + "]", "[]", json.dumps(posts[0]), "<html>"]
    )


def site_fetches(random: Random) -> list[dict]:
    rows = []
    for response_id in range(120):
        kind = ("robots", "sitemap", "sitemap", "api")[response_id % 4]
        text = {
            "robots": some_robots_file,
            "sitemap": some_sitemap,
            "api": some_api_answer,
        }[kind](random)
        gzipped = gzip.compress(text.encode())
        gzip_cases = [(None, gzipped)] * 4 + [
            (None, gzipped[:-5]),
            (None, gzip.compress(b"\xff")),
            (text, b"junk"),
        ]
        body, body_gz = random.choice(
            [(text, None)] * 12 + [(None, None)] + gzip_cases * (kind == "sitemap")
        )
        rows.append(
            {
                "response_id": response_id,
                "execution_id": 1,
                "kind": kind,
                "domain": random.choice(HOSTS),
                "url": f"https://a.example/map{random.randrange(13)}.xml",
                "hidden": random.choice([True, False, None]),
                "fetched_at": random_day(random),
                "status": random.choice([200] * 10 + [404, None]),
                "body": body,
                "body_gz": body_gz,
            }
        )
    bulk_entries = "".join(
        f"<url><loc>https://a.example/{n}</loc><priority>0.{n % 9}</priority></url>"
        for n in range(130)
    )
    rows.append(
        rows[1]
        | {
            "response_id": 500,
            "status": 200,
            "body": f"<urlset>{bulk_entries}</urlset>",
        }
    )
    dates = ["2025-03-03", "2025-03-04", "2025-04-02", "2999-01-01"]
    dated_entries = (
        f"<url><loc><![CDATA[{random_url(random)}]]></loc><lastmod>{day}</lastmod></url>"
        for day in dates * 15
    )
    rows.append(
        rows[1]
        | {
            "response_id": 501,
            "status": 200,
            "body": f"<urlset>{''.join(dated_entries)}</urlset>",
        }
    )
    return shuffle_with_duplicates(random, rows)


def runbooks(random: Random) -> list[dict]:
    lines = [
        *(
            "# One",
            "## Two **b** ",
            "###  Three",
            "#### ",
            "##### Five",
            " # Indented",
            "#None",
        ),
        *("```", "```", " ```sh\t", "````x`"),
        *(
            "| a | b |\n|---|---|\n| 1 |\n|1|2|3|",
            "\t| x || x |",
            "|",
            "| open",
            "| a |\n| b |",
        ),
        *(
            "- item **b** `c` ** `",
            "\t * star  ",
            "   12.\t ****x** ``` ",
            "-",
            "- ",
            "1.no",
            "٣. digit",
            "1. ",
        ),
        *("---", " --- ", "----", "", " \t"),
        *("a **b `c`** `d **e` f** g", "****``**", "x < y & z > \r", "é😀 ` ` \x0c"),
    ]
    texts = [
        random.choice(["\n", "\r\n"]).join(
            random.choices(lines, k=random.randrange(40))
        )
        for _ in range(40)
    ]
    documents = [None, "", "\n", "```", *texts, texts[0]]
    return [
        {"runbook_id": i, "file_path": "a.md", "markdown": text}
        for i, text in enumerate(documents)
    ]


TABLE_GENERATORS = (page_fetches, stored_pages, url_lists, site_fetches, runbooks)
