"""Data sources: message logs and directories of exported tables."""
