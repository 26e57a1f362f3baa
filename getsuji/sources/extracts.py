"""Extract job output in the landing directory: plain files whose paths are stable across runs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from getsuji.sources.filesystem import HadoopPath, OwnedFolder

EXTRACTS_DIR = "extracts"
# Readers skip names with a leading underscore, so staging and metadata files are never read as data.
METADATA_DIR = "_extracts"


@contextmanager
def draft_folder(landing: HadoopPath) -> Iterator[OwnedFolder]:
    """Yield a hidden staging directory on the same file system as the landed files, and delete it on exit."""
    staging_dir = (landing / METADATA_DIR).new_folder("draft")
    try:
        yield staging_dir
    finally:
        staging_dir.remove()


def list_extract_names(landing: HadoopPath) -> list[str]:
    """List every file name that the extract job has ever claimed."""
    claims_dir = landing / METADATA_DIR / "claims"
    return [
        name
        for claim_file in claims_dir.names()
        for name in (claims_dir / claim_file).read_text().split()
    ]


def publish_extract(
    landing: HadoopPath,
    staging_dir: OwnedFolder,
    staged_files: Mapping[str, OwnedFolder],
    header: str,
) -> None:
    """Publish each staged file with an atomic rename, so readers never see a partial file.

    File names are claimed before first use; a name already used by an upstream producer raises `FileExistsError`.
    A previously published file with no rows in this extract is overwritten with just the `header`.
    """
    output_dir = landing / EXTRACTS_DIR
    claims_dir = landing / METADATA_DIR / "claims"
    claimed_names = set(list_extract_names(landing))
    existing_names = set(output_dir.names())
    if conflicts := (existing_names - claimed_names) & staged_files.keys():
        raise FileExistsError(
            f"{(output_dir / min(conflicts)).path} was not written by the extract job"
        )
    if new_names := staged_files.keys() - claimed_names:
        claims_dir.publish(
            f"{len(claims_dir.names()):08d}", "\n".join(sorted(new_names))
        )
    output_dir.make_folder()
    for name in (existing_names & claimed_names) | staged_files.keys():
        if name not in staged_files:
            staging_dir.publish(name, header)
        staged_files.get(name, staging_dir / name).publish_as(output_dir / name)
