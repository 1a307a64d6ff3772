"""Client for the paginated API that returns an account's posts."""

from __future__ import annotations

import json
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import urlencode

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes an account and query parameters, and returns a page as JSON text:
# {"data": [post, ...], "meta": {"result_count": ..., "next_token": ...}}
Service = Callable[[int, Mapping[str, str]], str]

PAGE_SIZE = 100

_TOO_MANY_REQUESTS = 429
_MAX_BACKOFF_SECONDS = 900


@dataclass(frozen=True)
class HttpService:
    """An HTTP :data:`Service` whose ``url`` is a template with an ``{account}`` placeholder.

    The bearer token is read from ``token_file`` on the executors to keep it out of query plans and
    logs. Rate limits and transient errors are retried with exponential backoff.
    """

    url: str
    token_file: str
    attempts: int = 12
    timeout: float = 60

    def __call__(self, account: int, params: Mapping[str, str]) -> str:
        url = self.url.format(account=account)
        request = urllib.request.Request(f"{url}?{urlencode(params)}")
        token = Path(self.token_file).read_text().strip()
        request.add_unredirected_header("Authorization", f"Bearer {token}")
        for attempt in range(1, self.attempts):
            try:
                return self._get(request)
            except OSError as error:
                is_client_error = isinstance(error, HTTPError) and error.code < 500
                if is_client_error and error.code != _TOO_MANY_REQUESTS:
                    raise
                time.sleep(min(2**attempt, _MAX_BACKOFF_SECONDS))
        return self._get(request)

    def _get(self, request: urllib.request.Request) -> str:
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return response.read().decode()


def fetch_pages(
    service: Service,
    account: int,
    start: datetime,
    end: datetime,
    fields: Sequence[str],
) -> Iterator[tuple[str | None, str]]:
    """Paginate over the account's posts from ``start`` through ``end`` (UTC).

    Yields the request token and response body of each page, until the next token is missing or
    repeats. Raises ValueError if a response is not a valid page.
    """
    params = {
        "start_time": f"{start.isoformat()}Z",
        "end_time": f"{end.isoformat()}Z",
        "max_results": str(PAGE_SIZE),
        "tweet.fields": ",".join(fields),
    }
    token, seen_tokens = None, set()
    while token not in seen_tokens:
        seen_tokens.add(token)
        body = service(account, params | ({"pagination_token": token} if token else {}))
        page = json.loads(body)
        if not isinstance(page, dict) or not isinstance(page.get("meta"), dict):
            raise ValueError(f"the answer is no page: {body[:200]}")
        yield token, body
        token = page["meta"].get("next_token") or None
