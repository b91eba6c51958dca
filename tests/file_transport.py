"""Saved responses in place of a network."""

import os


class FileTransport:
    """A transport that answers from files: ``<root>/<name>`` for a URL ending in ``name``.

    A file ``<name>@<attempt>`` answers that attempt only; a first line ``HTTP <status>``
    sets the status (200 otherwise); a missing file answers 404. Used to replay saved
    responses and to test the fetchers without a network.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, url: str, attempt: int) -> tuple[int, str]:
        name = url.rsplit("/", 1)[-1]
        for candidate in (f"{self.root}/{name}@{attempt}", f"{self.root}/{name}"):
            if os.path.exists(candidate):
                with open(candidate, encoding="utf-8", newline="") as fh:
                    text = fh.read()
                if text.startswith("HTTP "):
                    head, _, rest = text.partition("\n")
                    return int(head.split()[1]), rest
                return 200, text
        return 404, '{"status":404}'
