"""Registry of built-in jobs. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Jobs that write data also take an ``output`` directory, which defaults to a new one under the cluster's shared
directory. Reuse the same ``output`` to resume from the previous run. Streaming jobs read new files as they
arrive in the dataset's table, unless another stream is passed as ``source``.
"""

from quayside.models import categories, freight, ratings, unusual_loads
from quayside.monitoring import lag, partitions, pulls, sketches
from quayside.plans import (
    change_tracking,
    daily,
    export,
    load,
    load_variants,
    payment_replay,
    raw_layer,
    repairs,
    seller_totals,
    several_runs,
    store,
    topics,
    warehouse,
)
from quayside.quality import fingerprints, keys, payloads, staging
from quayside.reports import customers, payments, sales
from quayside.streaming import consumers, payment_streams, seller_sales, upserts

JOB_GROUPS = {
    "Staging loads": (
        store.create_staging_tables,
        store.load_all_endpoints,
        several_runs.load_in_several_runs,
        load.load_users,
        load.load_sellers,
        load.load_products,
        load.load_orders,
        load.load_order_items,
        load.load_payments,
        load.load_feedback,
        load_variants.load_order_items_with_quarantine,
        load_variants.load_orders_changed_only,
        payment_replay.replay_payment_runs,
        daily.backfill_order_items_by_day,
        daily.rollback_orders,
        repairs.backfill_payment_hashes,
    ),
    "Derived tables and feeds": (
        raw_layer.land_records,
        raw_layer.load_run_log,
        raw_layer.payments_delta,
        change_tracking.product_history,
        change_tracking.order_item_change_feed,
        seller_totals.refresh_seller_totals,
        warehouse.build_key_hubs,
        warehouse.build_key_links,
        warehouse.order_facts,
        export.export_staging_to_database,
    ),
    "Topics": (
        topics.topic_round_trip,
        topics.publish_orders_to_topic,
        topics.archive_topic_messages,
        topics.read_order_item_topic,
    ),
    "Streams": (
        upserts.stream_upsert_orders,
        upserts.stream_topics_to_staging,
        upserts.stream_load_feedback,
        payment_streams.stream_new_payments,
        payment_streams.stream_order_payment_match,
        seller_sales.stream_seller_sales,
        consumers.stream_resume_consumer_group,
        consumers.stream_dead_letters,
        consumers.stream_topic_throughput,
    ),
    "Data quality": (
        payloads.failed_responses,
        payloads.invalid_values,
        payloads.silent_conversions,
        payloads.date_format_profile,
        payloads.payload_schema_drift,
        keys.page_duplicate_keys,
        keys.incoming_key_check,
        keys.upsert_preview,
        keys.unrecovered_records,
        keys.ignored_updates,
        fingerprints.fingerprint_collisions,
        fingerprints.stored_hash_audit,
        fingerprints.staging_checksums,
        fingerprints.api_topic_reconciliation,
        staging.orphan_references,
        staging.staging_column_profile,
    ),
    "Monitoring": (
        pulls.endpoint_outages,
        pulls.repeated_payloads,
        pulls.late_arriving_orders,
        lag.staging_load_lag,
        lag.consumer_lag,
        partitions.topic_partition_health,
        sketches.approx_distinct_keys,
        sketches.approx_payment_quantiles,
        sketches.approx_hot_keys,
        sketches.approx_known_hash_filter,
    ),
    "Reports": (
        sales.category_revenue,
        sales.seller_scorecard,
        sales.top_products_by_category,
        sales.products_bought_together,
        payments.payment_reconciliation,
        payments.payment_mix,
        customers.customer_cohorts,
        customers.linked_user_accounts,
    ),
    "Models": (
        ratings.predict_low_rating,
        freight.estimate_freight,
        categories.infer_product_category,
        unusual_loads.detect_unusual_loads,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
