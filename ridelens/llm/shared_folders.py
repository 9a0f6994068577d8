"""Open a folder that all executors share, from the address that Spark uses for it."""

from __future__ import annotations

from pyarrow.fs import FileSystem

#: Address forms that only Hadoop's connectors know, and the same place's common form.
COMMON_FORMS = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}


def open_folder(address: str) -> tuple[FileSystem, str]:
    """The file system of ``address`` and the folder's path in it."""
    for known, common in COMMON_FORMS.items():
        if address.startswith(known):
            address = common + address[len(known) :]
    return FileSystem.from_uri(address)
