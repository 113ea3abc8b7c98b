"""Generate small synthetic input tables in which nearly every row is an edge case.

URLs, IDs and timestamps are sampled from small pools to make ties, duplicates and collisions
common. The timestamps include a daylight saving time gap and overlap in America/New_York.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from gleanhouse.schemas import RAW_STORE_COLUMNS

FORUM_URL = "https://forum.example"
TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 31, 23, 59, 59),
    datetime(2025, 8, 1),
    datetime(2025, 8, 3, 12),
    datetime(2025, 8, 4),
    datetime(2025, 8, 31, 22, 59, 59),
    datetime(2025, 8, 31, 23),
    datetime(2025, 9, 1),
    datetime(2025, 11, 2, 1, 30),
]
NEWS_URLS = [
    f"https://news.example/a/{n}{suffix}"
    for n in range(14)
    for suffix in ("", " ", "#x", "#X")
]
TOPIC_PATHS = [
    f"topic?id={n}{suffix}" for n in (*range(1, 13), "007") for suffix in ("", "#cid1")
] + [
    "topic?id=",
    "topic?id=x",
    "Topic?id=3",
    "topic?id=2&go=comments",
    "topic?id=&next=topic?id=4",
]
TOPIC_URLS = [f"{FORUM_URL}/{path}" for path in TOPIC_PATHS]
TEXTS = [
    "",
    " ",
    "말 Word",
    "a <b> b </b>c",
    "　x&nbsp;",
    "1 < 2 &amp; 3",
    "p<!-- c --> q",
    "🙂" * 60,
]
WORDS = [
    None,
    "",
    " ",
    "Émile émile ÉMILE",
    "가나 다 R2D2",
    "x-ray 가나 가나",
    "ﬀﬀ 𝒜𝒜 zz",
]
NUMBERS = ["7", "+3", "-2", "007", "1,204", "3.0", "", "２"]
NUMBERS += ["2147483647", "-2147483648", "2147483648"]
BAD_MINUTES = [
    *(
        None,
        202508010000,
        "",
        "20250801",
        "2025080100000",
        " 202508010000",
        "-202508010000",
    ),
    *(
        "+1202508010000",
        "202508012400",
        "202508010060",
        "202502300000",
        "２02508010000",
    ),
]
DATE_STAMPS = [
    None,
    "",
    "2025-08-04오전 12:05",
    "2025-08-04오후 12:05",
    "2025-08-10오후 03:59",
    "2025-08-11오후 13:00",
    "2025-08-11오전 0:10",
    "2025-08-25오전 1:00\n",
    "2025-02-30오전 1:00",
    "2025-03-09오전 2:30",
]


class _EdgeCaseGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def maybe(self, value):
        return value if self.random() < 0.85 else ""

    def time(self):
        return self.pick(None, *TIMES)

    def ids(self, count):
        """Return shuffled, unique IDs with gaps. Some may be negative or exceed 32 bits."""
        return [
            n + 2**33 * (n % 5 == 0) for n in self.sample(range(-5, 3 * count), count)
        ]

    def with_copies(self, rows):
        return self.sample(
            rows := rows + self.choices(rows, k=len(rows) // 4), len(rows)
        )

    def link(self, href, attrs=""):
        start_tags = self.choices(
            [f'<a {attrs} href="{href}">', f"<A HREF='{href}' {attrs}>", "<a>"],
            [6, 3, 1],
        )
        return f"{start_tags[0]}{self.choice(TEXTS)}</a>"

    def topic_link(self, attrs=""):
        host = self.pick("", "", "", "/", f"{FORUM_URL}/", "https://other.example/")
        return self.link(host + self.choice(TOPIC_PATHS), attrs)

    def page(self, body):
        title = self.pick("", " - Forum", "T - Forum - Forum!")
        ignored_markup = "<script>'<h1 id=dic_area>no</h1>'</script><!-- <div class=votenum>9</div> -->"
        html = f"<html><head><title>{title}</title>{ignored_markup}</head>\r\n<body>{body}</body></html>"
        return self.choices(
            [html, html[: self.randrange(len(html))], "", None], [15, 2, 1, 2]
        )[0]

    def topic_block(self):
        heading = f"<h1>{self.choice(TEXTS)}</h1>"
        href = self.pick(
            'href="https://out.example/?a=1&amp;b"', "href=/topic?id=1", ""
        )
        label = self.pick(
            "댓글 1개",
            "댓글 1개",
            " 댓글 <b>2</b>개 ",
            "댓글과 토론",
            f"댓글 {self.choice(NUMBERS)}개",
        )
        parts = [
            f"<div class=votenum> {self.choice(NUMBERS)}</div>",
            f'<div class="link topictitle"><a id=tr1 {href}>{self.maybe(heading)}</a>'
            f"{self.maybe(self.topic_link())}<span>{self.choice(TEXTS)}</span></div>",
            f"<div class=topicdesc>{self.topic_link(self.pick('class=c99', ''))} more</div>",
            f"<div class=topicinfo><a href=/user?id=u>user42</a>{self.pick('3시간전', '2달전', ' 5분전')}"
            f"{self.maybe(f'<a class=u>{label}</a>')}</div>",
        ]
        return f'<div class="topic_row">{"".join(map(self.maybe, parts))}</div>'

    def thread_page(self):
        comments = (
            self.maybe(f"<span>{self.choice(TEXTS)}</span>")
            for _ in range(self.randrange(4))
        )
        rows = "".join(
            f"<div class=comment_row><div class=commentTD>{c}</div></div>"
            for c in comments
        )
        body = f"<div id=topic_contents><p>{self.choice(TEXTS)}<p>{self.random()}</div>"
        return self.page(
            self.topic_block()
            + self.maybe(body)
            + f"<div id=comment_thread>{rows}</div>"
        )

    def article_page(self):
        parts = [
            f"<h2 id=title_area><span>{self.choice(TEXTS)}</span></h2>",
            "<div class=media_end_head_info_datestamp><div><span>2025.08.11. 오후 3:05</div></div>",
            f"<ARTICLE id='dic_area'>{self.choice(TEXTS)}<br>{self.random()}</article>",
        ]
        return self.page("".join(map(self.maybe, parts)))

    def list_page(self, kind):
        indices = range(self.pick(0, 3, 25, 70))
        if kind == "news_list":
            items = "".join(
                f"<li>{self.maybe(self.link(self.choice(NEWS_URLS)))}</li>"
                for _ in indices
            )
            container = '<div id=main_content><div class="newsflash_body list_body">'
            return self.page(
                f"{container}<ul class=type06_headline>{items}</ul><ul><li><a href=no>"
            )
        if kind == "comments":
            items = "".join(
                f"<div id={self.pick('cid1', 'cid2', 'pin')}><div class=commentinfo>"
                f"{self.maybe(self.topic_link())}{self.maybe(self.topic_link())}</div>"
                f"{self.maybe(f'<div class=comment>{self.choice(TEXTS)}</div>')}</div>"
                for _ in indices
            )
        elif kind == "latest" and self.random() < 0.4:
            items = "".join(
                self.pick("", "</p><p>") + self.topic_link() for _ in indices
            )
        else:
            items = "".join(
                self.choices([self.topic_block() for _ in range(20)], k=len(indices))
            )
        return self.page(f"<main><article><div>{items}</div></article></main>")

    def list_captures(self):
        kinds = [
            "news_list",
            "news_list",
            "forum_list",
            "forum_list",
            "latest",
            "more",
            "comments",
        ]
        rows = [
            {
                "capture_id": capture_id,
                "sweep_id": self.randrange(5),
                "kind": kind,
                "page_no": (page_no := self.randrange(1, 5)),
                "url": f"{FORUM_URL}/?page={page_no}",
                "html": self.list_page(kind),
                "fetched_at": self.choice(TIMES),
            }
            for capture_id, kind in zip(self.ids(56), kinds * 8)
        ]
        return self.with_copies(rows)

    def page_captures(self):
        rows = []
        for capture_id in self.ids(200):
            is_news = self.random() < 0.5
            rows.append(
                {
                    "capture_id": capture_id,
                    "site": self.maybe("news" if is_news else "forum")
                    or self.pick("news", "forum", "other"),
                    "url": self.choice(NEWS_URLS if is_news else TOPIC_URLS[2:]),
                    "html": self.article_page() if is_news else self.thread_page(),
                    "load_error": self.pick(None, "", "timeout", "🙂" * 600),
                    "fetched_at": self.choice(TIMES),
                }
            )
        return self.with_copies(rows)

    def pages(self):
        parts = [
            "<nav><ul><li><a>x</a><li><a href=/a>",
            "<div class=ad> a <b> b",
            "<article><h1>",
            "</div>",
        ]
        return [
            {
                "page_id": page_id,
                "html": self.page("".join(self.choices(parts + TEXTS, k=6))),
            }
            for page_id in self.ids(30)
        ]

    def queue(self, urls):
        return [
            {
                "seq_no": seq_no,
                "source_type": self.pick("0", "0", "1"),
                "source_url": self.pick(urls[-1], self.choice(urls), self.choice(urls)),
                "status": self.choice("000000125556899X"),
                "retry_count": self.pick(-1, 0, 0, 1, 2, 3, 7),
                "error_msg": self.pick(None, "", "line one\nline two "),
                "create_dt": self.time(),
                "update_dt": self.time(),
                "comment_cnt": self.pick(None, 0, 1, 2, 2**31 - 1, -(2**31)),
            }
            for seq_no in self.ids(160)
        ]

    def master(self, urls):
        return [
            {
                "seq_no": seq_no,
                "news_url": self.pick(None, *urls),
                "news_title": self.choice(WORDS),
                "news_desc": self.choice(WORDS),
                "news_pub_date": self.choice(DATE_STAMPS),
                "news_update": self.time(),
            }
            for seq_no in self.ids(60)
        ]

    def topic_master(self, queue):
        external_urls = [
            "HTTP://WWW.Out.example:80/x",
            "https://out.example?q",
            "http://www.www.b#",
            "https://www.",
        ]
        topic_ids = ["1", "3", "7", *map(str, range(100, 130)), *[None] * 27]
        return [
            {
                **row,
                "ready_seq_no": self.pick(None, self.choice(queue)["seq_no"]),
                "topic_id": topic_id,
                "external_url": self.pick(
                    None, "", "ftp://c", f"{FORUM_URL}/x", "http://c", *external_urls
                ),
                "author": self.pick(None, "", "kim", "Kim", "k" * 101),
                "vote_count": self.pick(None, 0, 5, -5, 2**31 - 1, -(2**31)),
                "news_comments": self.pick(
                    None, "", "- a\n- \n- a\n", "before\n- b\nc - d\n-e", "- "
                ),
                "news_pub_date": self.pick(
                    None, "5분전", "99999일전", "100000일전", "3시간전", "3시간 전"
                ),
                "crawl_dt": self.time(),
            }
            for row, topic_id in zip(self.master(TOPIC_URLS[::3]), topic_ids)
        ]

    def comment_labels(self):
        return [
            {
                "comment_id": n,
                "comment_text": self.choice(WORDS),
                "sentiment": self.pick(None, 0, 1, 2),
            }
            for n in self.ids(60)
        ]

    def subway_csv(self):
        def generate_line():
            name = self.pick("1호선", '"1호선"', "1호선 ", "", '"a, ""b"""', "back\\")
            month = self.pick(
                "201801", '"201802"', "201812", "201901", "201813", "20183", " 201801"
            )
            fields = [
                "#1",
                name,
                month,
                self.pick(*NUMBERS[:4], *NUMBERS[5:], '"1,234"', " 5 "),
                "extra",
            ]
            record = ",".join(fields[: self.pick(1, 2, 3, 4, 4, 4, 4, 5)])
            return self.maybe(record) or self.pick("", " ")

        return [
            {"file_name": name, "line_no": line_no, "raw_line": generate_line()}
            for name in ("a", "a.csv", "a-1", "B.csv", "_x", "승차/2018.csv")
            for line_no in self.sample([*range(1, 30), 2**40], 22)
        ]

    def subway_rides(self):
        years = (2015, 2017, 2018, 2018, 2019)
        return [
            {
                "seq_no": seq_no,
                "t_type": self.pick(None, "1호선", "1호선 ", "q", "Q"),
                "t_date": self.maybe(date(self.choice(years), self.randint(1, 12), 1))
                or None,
                "t_count": self.pick(None, None, 0, 5, -5, 2**31 - 1),
            }
            for seq_no in self.ids(400)
        ]

    def store_ods(self):
        edge_case_values = [
            None,
            "",
            " ",
            "NULL",
            "#1",
            "007",
            'a,"b"\n',
            "\\",
            "a\r\nb",
            "☕",
            "　x\t",
        ]
        coordinates = [None, "0", "126.9", " 127.0 ", "127.1", "37.4"]
        coordinates += ["37.59999999999951", "-0.0000000000005", "1e2", "1270"]
        return [
            {
                **{name: self.choice(edge_case_values) for name in RAW_STORE_COLUMNS},
                "rec_no": rec_no,
                "delivery": self.pick("202412", "202503", "202506"),
                "col1": self.maybe(f"{self.pick('S', 's', ' S')}{self.randrange(150)}")
                or self.pick(None, "\xa0", "x" * 21, "🙂" * 20),
                "col9": self.pick(None, "UNKNOWN", "a", "B", "￮", "🙂"),
                "col13": self.pick("도", "도", "도 ", None),
                "col15": self.pick("군", "구"),
                "col17": self.pick("동", "리", "읍", " 면", "", f"{rec_no}가"),
                "col38": self.choice(coordinates),
                "col39": self.choice(coordinates),
            }
            for rec_no in self.ids(600)
        ]

    def weather_payloads(self):
        def generate_observation():
            minute = self.choice(TIMES[:3]) + timedelta(minutes=self.randrange(-4, 5))
            timestamp = self.maybe(f"{minute:%Y%m%d%H%M}") or self.choice(BAD_MINUTES)
            values = [20.5, 3, -0.5, -99.9, None, "-", "1.5", True, {"v": 1}, [2]]
            measurements = {
                key: self.choice(values)
                for key in ("temp", "humidity", "wind", "rain", "extra")
                if self.maybe(key)
            }
            return self.maybe({**measurements, "tm": timestamp}) or self.pick(
                None, 5, [], "text"
            )

        def generate_body():
            response = {
                "rows": [generate_observation() for _ in range(self.randrange(5))],
                "status": self.maybe("OK") or "ok",
            }
            text = json.dumps(response, indent=self.pick(None, 1))
            malformed_bodies = [
                None,
                "",
                text[:-1],
                f"{text} x",
                f"{text},{text}",
                f"[{text}]",
                text.replace('"', "'"),
            ]
            return self.maybe(text) or self.choice(malformed_bodies)

        rows = [
            {
                "payload_id": n,
                "station_id": self.randrange(4),
                "received_at": self.choice(TIMES),
                "body": generate_body(),
            }
            for n in self.ids(120)
        ]
        return self.with_copies(rows)


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    topic_queue = generator.queue(TOPIC_URLS[8:])
    return {
        "list_captures": generator.list_captures(),
        "page_captures": generator.page_captures(),
        "pages": generator.pages(),
        "news_queue": generator.queue(NEWS_URLS[10:]),
        "news_master": generator.master(NEWS_URLS[::3]),
        "topic_queue": topic_queue,
        "topic_master": generator.topic_master(topic_queue),
        "comment_labels": generator.comment_labels(),
        "subway_csv": generator.subway_csv(),
        "subway_rides": generator.subway_rides(),
        "store_ods": generator.store_ods(),
        "weather_payloads": generator.weather_payloads(),
        "weather_stations": [
            {"station_id": 0, "station_name": "same", "province": "도"},
            {"station_id": 1, "station_name": "same", "province": "도"},
            {"station_id": 2},
        ],
    }
