"""Generate small random tables with frequent ties, boundary values, duplicates and malformed data.

All data, including the corrupted text, is synthetic.
"""

import json
import random

from docketflow.protocol import FEEDS, INSERT_DOCUMENT, REQUIRED_SETTINGS
from tests.helpers import (
    account,
    ack,
    api_doc,
    at,
    capture,
    poll,
    receipt,
    record,
    step,
)

ABSENT = object()

IDS = [0, 1, 2, 3, 4, 5, 6, 7, 11, 13, 29, -9, 2**63 - 1]
INVALID_IDS = ["2", 2.0, 2.5, 2**63, True, None, [1], {"Id": 1}, ABSENT]
CASE_NUMBERS = [f"{n:07d}-00.2025.0.00.0001" for n in range(6)]
CASE_NUMBER_TEXTS = [
    *CASE_NUMBERS,
    *CASE_NUMBERS,
    f" {CASE_NUMBERS[0]}",
    "00000010020250000001",
    "7",
    "0",
    " ",
    "",
    None,
]
INVALID_CASE_NUMBERS = [0, 0.0, -5, 1.5, False, True, [], [0], {}, {"a": 1}, ABSENT]
TEXTS = ["texto", 'a "b"\n\\ c', "ação 📎", "é", " ", "", None]
DATES = [
    "2025-03-09T02:30:00",
    "2024-02-29T23:59:59",
    "2025-02-29T00:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09T02:30:00\n",
    "2025-03-09T02:30:00.5",
    "2025-3-9T02:30:00",
    "2025-03-09",
    None,
]
STATUSES = [200] * 5 + [
    201,
    204,
    299,
    302,
    399,
    400,
    401,
    429,
    500,
    503,
    599,
    600,
    None,
]
SECONDS = [
    0,
    0,
    1,
    2,
    59,
    60,
    600,
    1200,
    1201,
    3600,
    3601,
    79199,
    79200,
    86400,
    259200,
    900000,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _RandomRowGenerator(seed)
    return {
        "accounts": [
            account(1),
            account(2),
            *(gen.incomplete_account(n) for n in (3, 5, 6)),
        ],
        "deployments": [
            {
                "account_id": 1,
                "secret_names": ["PUB_1", None, "dist_1", "TOKEN_1", "TOKEN_1"],
            },
            {"account_id": 2, "secret_names": ["PUB_2", "DIST_2", "TOKEN_2", "DIST_1"]},
            {"account_id": 3, "secret_names": None},
        ],
        "polls": gen.with_repeats([gen.poll(n) for n in range(1, 120)]),
        "feed_records": gen.with_repeats([gen.record(n) for n in range(300)]),
        "receipts": gen.with_repeats([gen.receipt(n) for n in range(250)]),
        "acks": gen.with_repeats([gen.ack(n) for n in range(50)]),
        "folders": [gen.folder(n) for n in range(60)],
        "case_documents": [gen.case_document(n) for n in range(120)],
        "portal_steps": gen.with_repeats(
            [row for n in range(60) for row in gen.portal_run(n)]
        ),
        "redirects": gen.redirects(),
        "captures": [gen.capture(n) for n in range(60)],
        "api_docs": [gen.api_doc(n) for n in range(80)],
    }


class _RandomRowGenerator(random.Random):
    def pick(self, *choices):
        return self.choice(choices)

    def with_repeats(self, rows):
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(with_duplicates, len(with_duplicates))

    def object(self, fields):
        present = [
            (name, value) for name, value in fields.items() if value is not ABSENT
        ]
        return dict(self.sample(present, len(present)))

    def spell(self, value):
        return json.dumps(
            value, ensure_ascii=self.pick(True, False), indent=self.pick(None, 1)
        )

    def damaged(self, text):
        return self.pick(
            *[text] * 20, f" {text}\n", text[:-1], "<html>", "", "null", "7", None
        )

    def moment(self):
        return at(seconds=self.choice(SECONDS), microseconds=self.pick(0, 0, 0, 1, 999))

    def account_id(self):
        return self.pick(1, 1, 1, 2, 3, 4)

    def item_key(self, feed):
        return self.pick(*[f"{feed}:{n}" for n in IDS], f"{feed}:07", f"{feed}:x", None)

    def item(self):
        if self.random() < 0.3:
            return self.object(
                {"Id": self.pick(1, 2), "Texto": self.pick("ação", "ação", "Ação")}
            )
        fields = {
            "Id": self.choice(IDS * 3 + INVALID_IDS),
            "id": self.pick(1, ABSENT, ABSENT),
            "NumeroProcesso": self.choice(CASE_NUMBER_TEXTS * 2 + INVALID_CASE_NUMBERS),
            "Pasta": self.pick(*range(-1, 25), "3", 3.5, None, ABSENT),
            "Data": self.pick(*DATES, *DATES[:2] * 4, 5, ABSENT),
            "Texto": self.pick(*TEXTS, 5, ABSENT),
            "Diario": self.pick("Diário", 1, ABSENT),
            "Pagina": self.pick(4, "04", "1234567890", "4\n", "٤", -1, 4.5, ABSENT),
            "Vara": self.pick("1ª Vara", None, ABSENT),
            "Partes": self.pick([], [{"Nome": "A"}, None], "[1]", {}, ABSENT),
        }
        return self.pick(
            *[self.object(fields)] * 30, {}, [{"Id": 1}], '{"Id": 1}', 1, None, False
        )

    def incomplete_account(self, n):
        settings = {
            name: self.pick("x", " ", "0", "", None) for name in REQUIRED_SETTINGS
        }
        return account(n, **settings)

    def poll(self, n):
        feed = self.choice(FEEDS)
        items = [self.item() for _ in range(self.pick(0, 1, 1, 2, 2, 3, 3, 5, 5, 70))]
        key = self.pick(*[feed.envelope_key] * 6, feed.envelope_key.lower())
        payload = self.pick(*[items] * 10, None, json.dumps(items), {key: items})
        return poll(
            n,
            self.damaged(
                self.spell(self.pick(items, self.object({key: payload, "Avisos": [1]})))
            ),
            feed.name,
            run_id=self.randrange(12),
            account_id=self.account_id(),
            polled_at=self.moment(),
            elapsed_ms=self.pick(5, 900, None),
            status=self.choice(STATUSES),
        )

    def record(self, n):
        return record(
            n,
            self.damaged(self.spell(self.item())) or "",
            run_id=self.randrange(8),
            account_id=self.account_id(),
            feed=self.choice(FEEDS).name,
            pos=self.randrange(3),
            polled_at=self.moment(),
        )

    def receipt(self, n):
        feed = self.choice(FEEDS).name
        delays = (
            "0",
            "1",
            "060",
            "3600",
            "1234567890",
            " 5",
            "Sun, 09 Mar 2025",
            None,
            ABSENT,
        )
        headers = self.object(
            {key: self.choice(delays) for key in ("Retry-After", "RETRY-AFTER")}
        )
        error = self.object(
            {self.pick("Message", "Message", "message"): self.pick(*TEXTS, 7)}
        )
        return receipt(
            n,
            self.item_key(feed),
            self.choice(STATUSES),
            record_id=self.randrange(300),
            run_id=self.randrange(8),
            account_id=self.account_id(),
            feed=feed,
            case_number=self.choice(CASE_NUMBER_TEXTS),
            sent_at=self.moment(),
            elapsed_ms=self.pick(-1000, 0, 1, 1000, 2000, 60_000, 600_000, None),
            request_bytes=self.randrange(1, 500),
            headers=self.pick(headers, headers, None),
            body=self.damaged(self.spell(self.pick(error, error, [error]))),
        )

    def ack(self, n):
        ids = {
            "Ids": self.pick(self.choices([*IDS, "3", 4.0, None], k=3), [1, 1], [], 5)
        }
        payload = self.pick(ids, {"NumeroProcesso": self.pick(*CASE_NUMBER_TEXTS, 7)})
        overrides = {"account_id": self.account_id(), "sent_at": self.moment()}
        row = ack(n, payload, status=self.choice(STATUSES), **overrides)
        feed = self.pick(*[row["feed"]] * 8, "publications", "distributions")
        return row | {"payload": self.damaged(row["payload"]), "feed": feed}

    def folder(self, n):
        return {
            "folder_id": n,
            "account_id": self.account_id(),
            "case_number": self.choice(CASE_NUMBER_TEXTS),
            "opened_at": self.moment(),
            "closed_at": self.pick(None, self.moment(), self.moment()),
        }

    def case_document(self, n):
        return {
            "document_id": n,
            "account_id": self.account_id(),
            "item_key": self.item_key(self.choice(FEEDS).name),
            "descricao": self.choice(TEXTS),
            "ativo": self.pick(True, False, None),
            "handle_pasta": self.pick(*range(8), 99, None),
            "tipo_documento": self.pick("Publicacao", None),
            "data_documento": self.choice(DATES),
            "created_at": self.moment(),
        }

    def portal_run(self, n):
        def make_headers():
            names = ("Accept", "accept", " Accept")
            return self.pick(
                None, self.object({name: self.pick(*TEXTS, ABSENT) for name in names})
            )

        def make_form_field():
            key = self.pick("a$b", "a$b", None)
            value = self.pick(*TEXTS, "*~%7E+&=")
            return self.pick(
                {"key": key, "value": value}, {"key": key, "value": value}, None
            )

        contents = self.choices(
            ["", "a|b", "1|x||y|", "ação 📎\n"], k=self.randrange(4)
        )
        frames = "".join(
            f"{len(text)}|panel|{self.pick('', 'p')}|{text}|" for text in contents
        )
        return [
            step(
                n,
                name,
                base_headers=make_headers(),
                headers=make_headers(),
                form_fields=self.pick(
                    None, [make_form_field() for _ in range(self.randrange(4))]
                ),
                status=self.pick(200, 200, 200, 200, 200, 204, 500, None),
                body=self.damaged(
                    self.pick(frames, frames, f"0{frames}", f"9{frames}")
                ),
            )
            for name in ("page", "login", "submit")
            if self.random() < 0.9
        ]

    def redirects(self):
        host = "https://portal.example:8443"
        chain = [(f"{host}/chain/{n}", f"/chain/{n + 1}") for n in range(34)]
        random_edges = [
            (
                f"{host}/{self.randrange(15)}?a=/",
                self.pick(target, target, host + target, "", None),
            )
            for target in (f"/{self.randrange(18)}?a=/" for _ in range(40))
        ]
        return [
            {
                "hop_id": n,
                "account_id": self.account_id(),
                "seen_at": self.moment(),
                "url": url,
                "status": 302,
                "next_ref": target,
            }
            for n, (url, target) in enumerate(
                [*chain, *random_edges, (f"{host}/loop", "/loop")]
            )
        ]

    def capture(self, n):
        text = self.pick(
            '{"Message":"é"}', '{"Message":1}', " [1]", "{", "12|", "12", "\n<p>", ""
        )
        content = text.encode(
            self.pick("utf-8", "utf-8", "utf-8-sig", "latin-1", "utf-16")
        )
        return capture(
            n,
            self.pick(*[content] * 9, None),
            account_id=self.account_id(),
            file_name=self.pick("a.html", "A.html", "../cópia (2).html"),
            saved_at=self.moment(),
        )

    def api_doc(self, n):
        names = [
            f"z{INSERT_DOCUMENT}",
            f"a/{INSERT_DOCUMENT}~",
            INSERT_DOCUMENT.lower(),
        ]
        models = [*names, "Ação", 'A"b', "B"]

        def make_dict(keys, factory):
            return {
                key: factory()
                for key in self.sample(keys, self.randrange(len(keys) + 1))
            }

        def make_edge_case():
            return self.pick(
                {"z": 1, "a": 2}, {}, [], [0], "", "0", '{"a":1}', 0, 0.0, 3, None
            )

        def make_ref():
            return {
                "$ref": self.pick(
                    f"#/definitions/{self.choice(models)}", "#/other/B", 7
                )
            }

        def make_operation():
            fields = {
                self.pick("operationId", "operationid"): self.pick(*names, 1, ABSENT),
                "deprecated": self.pick(True, False, "true", 1, ABSENT),
            }
            return self.pick(*[self.object(fields)] * 4, make_edge_case())

        def make_path():
            return self.pick(
                make_dict(["get", "post", "GET", "parameters"], make_operation),
                make_edge_case(),
            )

        def make_property():
            return self.pick(
                {"type": self.pick("string", "boolean", 1)},
                make_ref(),
                [make_ref()],
                None,
            )

        def make_model():
            fields = {
                "required": self.pick(["ativo", "other", "other", 5], "other", ABSENT),
                "properties": make_dict(
                    ["descricao", "ativo", "Ativo", "other"], make_property
                ),
                "example": json.dumps(make_ref(), separators=(",", ":")),
            }
            return self.pick(*[self.object(fields)] * 4, make_edge_case())

        spec = {
            "info": self.pick({"version": self.pick("1", "1.0", 2, None)}, "1", ABSENT),
            "paths": self.pick(
                *[make_dict(["/a", "/é/{id}", "/b"], make_path)] * 6, [], ABSENT
            ),
            "definitions": self.pick(
                *[make_dict(models, make_model)] * 6, json.dumps({names[0]: {}})
            ),
            "extras": self.pick(
                make_dict(names, make_edge_case), [{names[0]: names[1]}], ABSENT
            ),
            **self.pick({}, {}, make_dict(names, make_edge_case)),
        }
        return api_doc(
            n,
            self.damaged(self.spell(self.object(spec))),
            account_id=self.account_id(),
            fetched_at=self.moment(),
            status=self.choice(STATUSES),
        )
