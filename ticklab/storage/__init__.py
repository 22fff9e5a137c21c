"""Shared-storage helpers: small files, scratch tables and atomically updated tables."""
