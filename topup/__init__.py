"""Top-up analytics on Spark: recharge KPIs, province rankings and word counts.

Batch queries live in ``topup.plans``, the streaming jobs in
``topup.streaming``; both are built from the DataFrame operators in
``topup.operators``.
"""
