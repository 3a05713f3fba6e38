"""Fake provider and case management services that log every request without opening a port."""

import json
import os
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from docketflow.sources.http import HttpClient, Response, Request


def made_up_secret(name: str) -> str:
    # Fake credentials, used only in tests.
    return f"s3cret-of-{name}"


def make_secret_resolver(*missing_names: str) -> Callable[[str], str]:
    """Return a resolver that raises LookupError for `missing_names` and fakes all other secrets."""

    def resolve(name: str) -> str:
        if name in missing_names:
            raise LookupError(name)
        return made_up_secret(name)

    return resolve


def respond_by_item_id(
    statuses: dict[int, int | None],
) -> Callable[[Request], Response]:
    """Return a handler that maps item IDs to statuses (default 200; None simulates a timeout)."""

    def handle_request(request: Request) -> Response:
        key = request.headers.get("Idempotency-Key")
        status = statuses.get(int(key.partition(":")[2]), 200) if key else 200
        if status is None:
            raise TimeoutError("too slow")
        return Response(status, f"reply to {key}")

    return handle_request


@dataclass
class FakeServices:
    """Fake HTTP services that log to one file per thread, as requests run in worker processes."""

    notes: Path

    def client(
        self,
        handler: Callable[[Request], Response] | None = None,
        secrets: Callable[[str], str] = made_up_secret,
        **options,
    ) -> HttpClient:
        handler = handler or respond_by_item_id({})

        def transport(request: Request) -> Response:
            entry = request._asdict() | {"started": time.time()}
            entry["body"] = request.body and json.loads(request.body)
            try:
                return handler(request)
            finally:
                with open(
                    self.notes / f"{os.getpid()}-{threading.get_ident()}", "a"
                ) as log_file:
                    print(json.dumps(entry | {"ended": time.time()}), file=log_file)

        return HttpClient(transport, secrets, **options)

    def requests(self) -> list[dict]:
        lines = [
            line
            for path in self.notes.iterdir()
            for line in path.read_text().splitlines()
        ]
        return sorted(map(json.loads, lines), key=lambda entry: entry["started"])

    def posts(self) -> list[dict]:
        return [
            entry for entry in self.requests() if entry["url"].endswith("/documents")
        ]

    def posted_keys(self) -> list[str]:
        return sorted(
            entry["headers"].get("Idempotency-Key", "") for entry in self.posts()
        )

    def confirmations(self) -> list[dict]:
        bodies = [
            entry["body"]
            for entry in self.requests()
            if entry["url"].endswith("/confirm")
        ]
        return sorted(bodies, key=json.dumps)
