"""Declared schemas of the ad-server feed and the column order of the enriched output.

Every delivery is read under these schemas, never by inference, so a file binds by
position and a changed upstream type fails loudly instead of drifting silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
}


def struct(ddl_text: str) -> StructType:
    """A flat ``name type, name type`` list as a StructType of nullable fields."""
    fields = []
    for item in ddl_text.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# The 103 columns of one impression line, in the feed's order.
IMPRESSION_DDL = """
    event_time bigint,
    user_id string,
    advertiser_id bigint,
    campaign_id bigint,
    ad_id bigint,
    rendering_id bigint,
    creative_version int,
    site_id_dcm bigint,
    placement_id bigint,
    country_code string,
    state_region string,
    browser_platform_id bigint,
    browser_platform_version string,
    operating_system_id bigint,
    designated_market_area_dma_id bigint,
    city_id bigint,
    zip_postal_code string,
    u_value string,
    event_type string,
    event_subtype string,
    dbm_auction_id string,
    dbm_request_time bigint,
    dbm_advertiser_id bigint,
    dbm_insertion_order_id bigint,
    dbm_line_item_id bigint,
    dbm_creative_id bigint,
    dbm_bid_price_usd bigint,
    dbm_bid_price_partner_currency bigint,
    dbm_bid_price_advertiser_currency bigint,
    dbm_url string,
    dbm_site_id bigint,
    dbm_language string,
    dbm_adx_page_categories string,
    dbm_matching_targeted_keywords string,
    dbm_exchange_id bigint,
    dbm_attributed_inventory_source_external_id string,
    dbm_attributed_inventory_source_is_public boolean,
    dbm_ad_position bigint,
    dbm_country_code string,
    dbm_designated_market_area_dma_id bigint,
    dbm_zip_postal_code string,
    dbm_state_region_id bigint,
    dbm_city_id bigint,
    dbm_operating_system_id bigint,
    dbm_browser_platform_id bigint,
    dbm_browser_timezone_offset_minutes bigint,
    dbm_net_speed bigint,
    dbm_matching_targeted_segments string,
    dbm_isp_id bigint,
    dbm_device_type bigint,
    dbm_mobile_make_id bigint,
    dbm_mobile_model_id bigint,
    dbm_view_state string,
    partner1_id string,
    partner2_id string,
    dbm_media_cost_usd bigint,
    dbm_media_cost_partner_currency bigint,
    dbm_media_cost_advertiser_currency bigint,
    dbm_revenue_usd bigint,
    dbm_revenue_partner_currency bigint,
    dbm_revenue_advertiser_currency bigint,
    dbm_total_media_cost_usd bigint,
    dbm_total_media_cost_partner_currency bigint,
    dbm_total_media_cost_advertiser_currency bigint,
    dbm_cpm_fee1_usd int,
    dbm_cpm_fee1_partner_currency bigint,
    dbm_cpm_fee1_advertiser_currency bigint,
    dbm_cpm_fee2_usd bigint,
    dbm_cpm_fee2_partner_currency bigint,
    dbm_cpm_fee2_advertiser_currency bigint,
    dbm_cpm_fee3_usd bigint,
    dbm_cpm_fee3_partner_currency bigint,
    dbm_cpm_fee3_advertiser_currency bigint,
    dbm_cpm_fee4_usd bigint,
    dbm_cpm_fee4_partner_currency bigint,
    dbm_cpm_fee4_advertiser_currency bigint,
    dbm_cpm_fee5_usd bigint,
    dbm_cpm_fee5_partner_currency bigint,
    dbm_cpm_fee5_advertiser_currency bigint,
    dbm_media_fee1_usd bigint,
    dbm_media_fee1_partner_currency bigint,
    dbm_media_fee1_advertiser_currency bigint,
    dbm_media_fee2_usd bigint,
    dbm_media_fee2_partner_currency bigint,
    dbm_media_fee2_advertiser_currency bigint,
    dbm_media_fee3_usd bigint,
    dbm_media_fee3_partner_currency bigint,
    dbm_media_fee3_advertiser_currency bigint,
    dbm_media_fee4_usd bigint,
    dbm_media_fee4_partner_currency bigint,
    dbm_media_fee4_advertiser_currency bigint,
    dbm_media_fee5_usd bigint,
    dbm_media_fee5_partner_currency bigint,
    dbm_media_fee5_advertiser_currency bigint,
    dbm_data_fees_usd bigint,
    dbm_data_fees_partner_currency bigint,
    dbm_data_fees_advertiser_currency bigint,
    dbm_billable_cost_usd bigint,
    dbm_billable_cost_partner_currency bigint,
    dbm_billable_cost_advertiser_currency bigint,
    active_view_eligible_impressions bigint,
    active_view_measurable_impressions bigint,
    active_view_viewable_impressions bigint
"""

# The eleven lookup ("match") tables, each in file order.
LOOKUP_DDL = {
    "advertisers": "floodlight_configuration bigint, advertiser_id bigint, advertiser string, "
    "advertiser_group_id bigint, advertiser_group string",
    "campaigns": "advertiser_id bigint, campaign_id bigint, campaign string, campaign_start_date string, "
    "campaign_end_date string, billing_invoice_code string",
    "ads": "advertiser_id bigint, campaign_id bigint, ad_id bigint, ad string, ad_click_url string, "
    "ad_type string, creative_pixel_size string, ad_comments string",
    "creatives": "advertiser_id bigint, rendering_id bigint, creative_id bigint, creative string, "
    "creative_last_modified_date bigint, creative_type string, creative_pixel_size string, "
    "creative_image_url string, creative_version int",
    "sites": "site_id_dcm bigint, site_dcm string, site_id_site_directory bigint, site_site_directory string",
    "placements": "campaign_id bigint, site_id_dcm bigint, placement_id bigint, site_keyname string, "
    "placement string, content_category string, placement_strategy string, placement_start_date string, "
    "placement_end_date string, placement_group_type string, packageroad_block_id bigint, "
    "placement_cost_structure string, placement_cap_cost_option string, activity_id bigint, "
    "flighting_activated boolean",
    "states": "state_region string, state_region_full_name string",
    "browsers": "browser_platform_id bigint, browser_platform string",
    "operating_systems": "operating_system_id bigint, operating_system string",
    "designated_market_areas": "designated_market_area_dma_id bigint, designated_market_area_dma string",
    "cities": "city_id bigint, city string",
}

LOOKUP_TABLES = tuple(LOOKUP_DDL)
FACT_TABLE = "impression"
ALL_TABLES = (FACT_TABLE,) + LOOKUP_TABLES

# Stacked tables carry the delivery that a row came in as two trailing columns.
DELIVERY_COLUMNS = ("client", "file_date")
DELIVERY_DDL = "client string, file_date string"


def ddl(table: str) -> str:
    """Declared DDL of a feed table, without the delivery columns."""
    return IMPRESSION_DDL if table == FACT_TABLE else LOOKUP_DDL[table]


def schema(table: str, with_delivery: bool = False) -> StructType:
    """Declared schema of a feed table, optionally followed by client and file_date."""
    text = ddl(table).strip()
    if with_delivery:
        text = f"{text}, {DELIVERY_DDL}"
    return struct(text)


def columns(table: str) -> list[str]:
    return schema(table).fieldNames()


IMPRESSION_COLUMNS = columns(FACT_TABLE)

# Derived columns and lookup labels, each placed right after the fact column it
# explains. This fixes the 119-column order of the enriched output.
INSERTED_AFTER = {
    "event_time": ("event_time_part", "millisecond_part", "event_date_part"),
    "advertiser_id": ("advertiser",),
    "campaign_id": ("campaign",),
    "ad_id": ("ad",),
    "rendering_id": ("creative_id", "creative"),
    "site_id_dcm": ("site_dcm",),
    "placement_id": ("placement",),
    "state_region": ("region", "state_region_full_name"),
    "browser_platform_id": ("browser_platform",),
    "operating_system_id": ("operating_system",),
    "designated_market_area_dma_id": ("designated_market_area_dma",),
    "city_id": ("city",),
}


def _enriched_order() -> list[str]:
    out: list[str] = []
    for name in IMPRESSION_COLUMNS:
        out.append(name)
        out.extend(INSERTED_AFTER.get(name, ()))
    return out


ENRICHED_COLUMNS = _enriched_order()
ADDED_COLUMNS = [c for cols in INSERTED_AFTER.values() for c in cols]
TIME_PART_COLUMNS = list(INSERTED_AFTER["event_time"])
LABEL_COLUMNS = [c for c in ADDED_COLUMNS if c not in TIME_PART_COLUMNS]

# The compact view of an enriched row: the twelve fact columns that lookups and time
# parts are computed from, followed by the sixteen added columns.
ENRICHMENT_KEY_COLUMNS = [
    "event_time",
    "advertiser_id",
    "campaign_id",
    "ad_id",
    "rendering_id",
    "site_id_dcm",
    "placement_id",
    "state_region",
    "browser_platform_id",
    "operating_system_id",
    "designated_market_area_dma_id",
    "city_id",
]
ENRICHMENT_VIEW_COLUMNS = ENRICHMENT_KEY_COLUMNS + [
    "event_time_part",
    "millisecond_part",
    "event_date_part",
    "advertiser",
    "campaign",
    "ad",
    "creative_id",
    "creative",
    "site_dcm",
    "placement",
    "region",
    "state_region_full_name",
    "browser_platform",
    "operating_system",
    "designated_market_area_dma",
    "city",
]

assert len(IMPRESSION_COLUMNS) == 103
assert len(ENRICHED_COLUMNS) == 119

# Types of the sixteen added columns.
ADDED_DDL = {
    "event_time_part": "string",
    "millisecond_part": "double",
    "event_date_part": "string",
    "advertiser": "string",
    "campaign": "string",
    "ad": "string",
    "creative_id": "bigint",
    "creative": "string",
    "site_dcm": "string",
    "placement": "string",
    "region": "string",
    "state_region_full_name": "string",
    "browser_platform": "string",
    "operating_system": "string",
    "designated_market_area_dma": "string",
    "city": "string",
}


def enriched_schema(with_delivery: bool = False) -> StructType:
    """Schema of the 119-column enriched table, optionally with client and file_date."""
    fact = {f.name: f.dataType.simpleString() for f in schema(FACT_TABLE).fields}
    text = ", ".join(f"{name} {fact.get(name) or ADDED_DDL[name]}" for name in ENRICHED_COLUMNS)
    if with_delivery:
        text = f"{text}, {DELIVERY_DDL}"
    return struct(text)
