import pytest

from gleanery.llm.archive_files import (
    make_compressor,
    make_decompressor,
    open_file,
    train_dictionary,
    write_file,
)


def test_failed_write_leaves_no_visible_file_and_retry_overwrites(tmp_path):
    def generate_failing_chunks():
        yield b"half"
        raise InterruptedError

    path = f"file:{tmp_path}/shard"
    with pytest.raises(InterruptedError):
        write_file(path, generate_failing_chunks())
    assert not list(tmp_path.glob("[!.]*"))
    assert [
        write_file(path, [attempt, b" attempt"]) for attempt in (b"first", b"second")
    ] == [13, 14]
    with open_file(path) as file:
        assert file.read() == b"second attempt"


@pytest.mark.parametrize("samples", [[], [b""], [b"one sample"] * 3])
def test_too_few_samples_produce_empty_dictionary(samples):
    dictionary = train_dictionary(samples, 1024)
    assert (
        dictionary == b""
        and make_decompressor(dictionary).decompress(
            make_compressor(dictionary, 3).compress(b"x")
        )
        == b"x"
    )
