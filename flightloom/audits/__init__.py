"""Data quality audits that cross-check landed files, corrected timestamps and airport data."""
