"""Factories for input rows with sensible defaults."""

from tests.support.tables import at


def make_seed_list(*lines: str) -> list[dict]:
    return [
        {"list_id": 7, "line_no": line_no, "execution_id": 1, "csv_line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_fetch(
    fetch_id: int, url: str | None = "https://a.example/", **overrides
) -> dict:
    defaults = {
        "execution_id": 1,
        "domain": "a.example",
        "fetched_at": at(),
        "status": 200,
        "html": "<p>page</p>",
    }
    return {"fetch_id": fetch_id, "url": url, **defaults, **overrides}


def stored(url_key: str, **overrides) -> dict:
    defaults = {
        "fetch_id": 0,
        "domain": "a.example",
        "fetched_at": at(days=-1),
        "html": "<p>page</p>",
    }
    return {"url_key": url_key, **defaults, **overrides}


def make_response(response_id: int, kind: str, body: str | None, **overrides) -> dict:
    defaults = {
        "execution_id": 1,
        "domain": "a.example",
        "url": f"https://a.example/{kind}",
        "fetched_at": at(),
    }
    return {
        "response_id": response_id,
        "kind": kind,
        "body": body,
        "status": 200,
        **defaults,
        **overrides,
    }


def sitemap(response_id: int, *locs: str, **overrides) -> dict:
    entries = "".join(f"<url><loc>{loc}</loc></url>" for loc in locs)
    return make_response(
        response_id, "sitemap", f"<urlset>{entries}</urlset>", **overrides
    )


def make_event(event_id: int, kind: str, minutes: float, **overrides) -> dict:
    defaults = {
        "execution_id": 1,
        "cluster_name": "north",
        "received_at": at(minutes=minutes),
    }
    return {
        "event_id": event_id,
        "kind": kind,
        "ts": at(minutes=minutes),
        **defaults,
        **overrides,
    }


def checkpoint(checkpoint_id: int, stage: str, status: str, **overrides) -> dict:
    defaults = {"execution_id": 1, "recorded_at": at(seconds=checkpoint_id)}
    return {
        "checkpoint_id": checkpoint_id,
        "stage": stage,
        "status": status,
        **defaults,
        **overrides,
    }


def make_cloud_page(dump_id: int, kind: str, body: str | None) -> dict:
    return {
        "dump_id": dump_id,
        "execution_id": 1,
        "kind": kind,
        "listed_at": at(days=1),
        "body": body,
    }
