"""Cross-domain jobs and the shared storage area they publish to."""
