"""Readers and writers: delimited exports with rejects, CSV with a header, LIBSVM, export layouts."""
