"""Opening folders by the addresses that Spark knows them by."""

from __future__ import annotations

from pyarrow import fs

#: Spark's names of stores and mounts, and what other readers call them.
SAME_STORE = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}


def plain_address(address: str) -> str:
    """``address`` as other readers than Spark's know it; a path stays as it is."""
    for ours, theirs in SAME_STORE.items():
        if address.startswith(ours):
            return theirs + address[len(ours) :].lstrip("/")
    if address.startswith("file:"):
        return "/" + address[5:].lstrip("/")
    return address


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``address``, and the path there."""
    return fs.FileSystem.from_uri(plain_address(address))
