"""DataFrame-to-DataFrame operators over inventory, ledger, uploads and requests."""
