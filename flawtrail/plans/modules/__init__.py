"""Exploit-module catalogs."""
