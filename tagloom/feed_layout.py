"""Column layout of the daily customer feed and definitions of the 67 tags derived from it."""

from dataclasses import dataclass
from enum import Enum, auto


class FieldKind(Enum):
    """How a feed field is interpreted."""

    ID = auto()
    FLAG = auto()
    NEGATED_FLAG = auto()
    CATEGORY = auto()
    PRESENCE = auto()
    SCORE = auto()
    UNUSED = auto()


@dataclass(frozen=True)
class Feature:
    """A tag with its source column and scoring method. `values` lists the categories that qualify for the tag."""

    tag: str
    column: str
    kind: FieldKind
    values: tuple[str, ...] = ()


# Feed columns, in file order.
FEED_COLUMNS = {
    "identifier_id": FieldKind.ID,
    "my_newparent": FieldKind.FLAG,
    "my_elderly": FieldKind.FLAG,
    "my_landlord": FieldKind.FLAG,
    "my_socialite": FieldKind.FLAG,
    "my_entrepreneur": FieldKind.FLAG,
    "my_hwhitecollar": FieldKind.FLAG,
    "my_wushih": FieldKind.FLAG,
    "my_publicservant": FieldKind.FLAG,
    "my_financeelite": FieldKind.FLAG,
    "my_techelite": FieldKind.FLAG,
    "my_vipheir": FieldKind.FLAG,
    "my_viprelative": FieldKind.FLAG,
    "my_lowspending": FieldKind.FLAG,
    "my_wealthlevel": FieldKind.UNUSED,
    "my_ecshopper": FieldKind.SCORE,
    "my_gaming": FieldKind.SCORE,
    "my_3c": FieldKind.SCORE,
    "my_foodie": FieldKind.SCORE,
    "my_cvs": FieldKind.SCORE,
    "my_hypermarket": FieldKind.SCORE,
    "my_shoppingmall": FieldKind.SCORE,
    "my_budgetitem": FieldKind.SCORE,
    "my_traveler": FieldKind.SCORE,
    "my_pricesensitive": FieldKind.SCORE,
    "my_mileage": FieldKind.SCORE,
    "my_highspending": FieldKind.SCORE,
    "my_potential_fund": FieldKind.SCORE,
    "my_potential_wholelifeinsurance": FieldKind.SCORE,
    "my_potential_investinsurance": FieldKind.SCORE,
    "my_potential_generalinsurance": FieldKind.SCORE,
    "my_potential_ifx": FieldKind.SCORE,
    "my_potential_ifxfd": FieldKind.SCORE,
    "my_potential_installment": FieldKind.SCORE,
    "my_potential_mobilepayment": FieldKind.SCORE,
    "my_twdsteadyincome": FieldKind.SCORE,
    "my_largeincomecurrentmonth": FieldKind.SCORE,
    "my_twdincomeincrease": FieldKind.SCORE,
    "my_twdincomedecrease": FieldKind.SCORE,
    "my_fundinvestincrease": FieldKind.SCORE,
    "my_fundinvestdecrease": FieldKind.SCORE,
    "my_highdividend": FieldKind.SCORE,
    "my_highfreqtrading": FieldKind.SCORE,
    "i_dontmkt": FieldKind.FLAG,
    "i_mktblacklist": FieldKind.FLAG,
    "i_noinstallment": FieldKind.FLAG,
    "i_salaryacct": FieldKind.FLAG,
    "i_ccpreapprove": FieldKind.FLAG,
    "i_youth": FieldKind.CATEGORY,
    "i_vip": FieldKind.CATEGORY,
    "i_fa": FieldKind.FLAG,
    "i_bdmonth": FieldKind.UNUSED,
    "p_lifeinsurance": FieldKind.UNUSED,
    "p_cashadvance": FieldKind.FLAG,
    "p_installment": FieldKind.FLAG,
    "p_revolvingcredit": FieldKind.FLAG,
    "p_cubecard": FieldKind.FLAG,
    "p_worldcard": FieldKind.FLAG,
    "p_stockacct": FieldKind.UNUSED,
    "p_stocktrx": FieldKind.FLAG,
    "p_account": FieldKind.UNUSED,
    "p_loan": FieldKind.UNUSED,
    "p_potentialborrower": FieldKind.FLAG,
    "p_xyzcouponltd": FieldKind.PRESENCE,
    "p_missionwall": FieldKind.UNUSED,
    "p_linelinked": FieldKind.FLAG,
    "product_ccspendinglast30d": FieldKind.UNUSED,
    "call_cctrxlist": FieldKind.FLAG,
    "call_cclost": FieldKind.FLAG,
    "call_cctrxdispute": FieldKind.FLAG,
    "call_ccbill": FieldKind.FLAG,
    "call_cclimit": FieldKind.FLAG,
    "call_cclimitraise": FieldKind.FLAG,
    "call_nolevel4record": FieldKind.FLAG,
}

ID_COLUMN = "identifier_id"
FLAG_COLUMNS = tuple(
    column for column, kind in FEED_COLUMNS.items() if kind is FieldKind.FLAG
)
SCORE_COLUMNS = tuple(
    column for column, kind in FEED_COLUMNS.items() if kind is FieldKind.SCORE
)

# Scores range from 0 to this value; boolean features score either 0 or the maximum.
MAX_SCORE = 1000

# Sentinel id that the upstream system uses for rows it could not attribute to a customer.
PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"

FEATURES = (
    *(Feature(column.upper(), column, FieldKind.FLAG) for column in FLAG_COLUMNS),
    Feature("P_CUBECARD_NA", "p_cubecard", FieldKind.NEGATED_FLAG),
    Feature("P_WORLDCARD_NA", "p_worldcard", FieldKind.NEGATED_FLAG),
    Feature("I_YOUTH", "i_youth", FieldKind.CATEGORY, ("UNDER25",)),
    Feature("I_VIP", "i_vip", FieldKind.CATEGORY, ("H", "V", "S")),
    Feature("P_XYZCouponLTD", "p_xyzcouponltd", FieldKind.PRESENCE),
    *(Feature(column.upper(), column, FieldKind.SCORE) for column in SCORE_COLUMNS),
)

TAG_NAMES = tuple(feature.tag for feature in FEATURES)
SCORE_TAGS = tuple(
    feature.tag for feature in FEATURES if feature.kind is FieldKind.SCORE
)

# Tags of customers who must not be contacted.
OPT_OUT_TAGS = ("I_DONTMKT", "I_MKTBLACKLIST")
