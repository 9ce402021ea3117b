"""Source system feed definitions and landing folder readers."""
