"""A made-up report API for tests, served from files: nothing talks to a network.

``config`` names a folder holding ``<route>-<page>.json`` (the records of a
page), ``<route>.envelope`` (answer with an envelope carrying totalPages rather
than a bare array) and ``<route>-<page>.fail`` (answer the first request for
that page with 503). Files are read by whichever process fetches, so executors
see the same API as the driver. The bodies are invented for the test.

``fetch_with_token`` also wants an access token, each good for one request; tokens are
invented, too.
"""

import json
import os


def fetch(request):
    route, page, config = request.route, request.page, request.config
    marker = os.path.join(config, f"{route}-{page}.fail")
    try:
        os.rename(marker, marker + "ed")
        return 503, json.dumps({"error": "busy"})
    except FileNotFoundError:
        pass
    path = os.path.join(config, f"{route}-{page}.json")
    records = json.load(open(path, encoding="utf-8")) if os.path.exists(path) else []
    if os.path.exists(os.path.join(config, f"{route}.envelope")):
        total = len([f for f in os.listdir(config) if f.startswith(route + "-") and f.endswith(".json")])
        return 200, json.dumps({"data": records, "currentPage": page, "totalPages": total})
    return 200, json.dumps(records)


_unused = set()


def renew(request):
    token = f"made-up-token-{os.urandom(4).hex()}"
    _unused.add(token)
    return token


def fetch_with_token(request):
    if request.token not in _unused:
        return 403, json.dumps({"error": f"{request.token} has expired"})
    _unused.remove(request.token)
    return fetch(request)
