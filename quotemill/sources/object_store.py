"""Read and write individual objects in a bucket or folder from within Spark tasks.

Spark's writers generate their own file names, so tasks use PyArrow file systems instead.
"""

import uuid
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import unquote, urlparse

from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import SparkSession

from quotemill.sources import files


@dataclass(frozen=True)
class ObjectStore:
    """A ``location`` URI with optional connection settings for an S3-compatible store."""

    location: str
    endpoint: str | None = None
    region: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        endpoint: str | None = None,
        access_key: str | None = None,
        secret_key: str | None = None,
    ) -> Self:
        """Return the store at ``location``, taking defaults from Spark's ``fs.s3a`` settings."""
        if not urlparse(location).scheme:
            location = files.absolute_uri(spark, location)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

        def get_s3a_setting(name: str) -> str | None:
            bucket_override = hadoop_conf.get(
                f"fs.s3a.bucket.{urlparse(location).netloc}.{name}"
            )
            return bucket_override or hadoop_conf.get(f"fs.s3a.{name}") or None

        endpoint = endpoint or get_s3a_setting("endpoint")
        if endpoint and "://" not in endpoint:
            scheme = (
                "http"
                if get_s3a_setting("connection.ssl.enabled") == "false"
                else "https"
            )
            endpoint = f"{scheme}://{endpoint}"
        default_credentials = map(
            get_s3a_setting, ("access.key", "secret.key", "session.token")
        )
        credentials = (access_key, secret_key) if access_key else default_credentials
        return cls(location, endpoint, get_s3a_setting("endpoint.region"), *credentials)

    def connect(self) -> "Connection":
        """Open a connection to the store. Call this inside the task that uses it."""
        scheme, _, path = self.location.partition("://")
        if scheme not in ("s3", "s3a"):
            return Connection(*FileSystem.from_uri(self.location), atomic_writes=False)
        fs = S3FileSystem(
            endpoint_override=self.endpoint,
            region=self.region,
            access_key=self.access_key,
            secret_key=self.secret_key,
            session_token=self.session_token,
        )
        return Connection(fs, unquote(path).rstrip("/"), atomic_writes=True)


@dataclass(frozen=True)
class Connection:
    """An open store connection. ``atomic_writes`` means the store never exposes partial uploads."""

    system: FileSystem
    root: str
    atomic_writes: bool

    def get(self, path: str) -> bytes | None:
        """Return an object's bytes, or None if it does not exist."""
        try:
            with self.system.open_input_stream(f"{self.root}/{path}") as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def put(self, path: str, content: bytes) -> None:
        """Atomically create or overwrite an object."""
        target_path = write_path = f"{self.root}/{path}"
        if not self.atomic_writes:
            folder = target_path.rpartition("/")[0]
            self.system.create_dir(folder)
            write_path = f"{folder}/.{uuid.uuid4().hex}"
        with self.system.open_output_stream(write_path) as stream:
            stream.write(content)
        if write_path != target_path:
            self.system.move(write_path, target_path)
