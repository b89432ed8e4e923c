"""Firewall and security-appliance log analytics on Spark.

Raw syslog tables (FortiGate, PAN-OS and other appliances) become typed,
enriched event tables, per-minute rollups and threat-hunting reports, all as
DataFrame jobs that Catalyst plans and Spark distributes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
