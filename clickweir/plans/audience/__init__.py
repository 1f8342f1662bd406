"""Audience analytics: sessions, retention, category reach and segmentation."""
