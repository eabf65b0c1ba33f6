"""Readers and writers for the raw inputs of the text and regression jobs."""

from lexridge.sources.tables import SCHEMAS, read_table
from lexridge.sources.text import scan_text_lines, scan_text_corpus, read_line_files, read_corpus_folder, numbered_lines
from lexridge.sources.scores import scan_term_scores, score_line_audit, write_pair_text, read_pair_text
from lexridge.sources.labelled import scan_labelled_csv, labelled_csv_audit, parse_labelled_lines
from lexridge.sources.models import parse_model_lines, model_coefficients, write_model_line, read_model_line

__all__ = [
    "SCHEMAS",
    "read_table",
    "scan_text_lines",
    "scan_text_corpus",
    "read_line_files",
    "read_corpus_folder",
    "numbered_lines",
    "score_line_audit",
    "write_pair_text",
    "read_pair_text",
    "scan_labelled_csv",
    "labelled_csv_audit",
    "parse_labelled_lines",
    "parse_model_lines",
    "model_coefficients",
    "write_model_line",
    "read_model_line",
]
