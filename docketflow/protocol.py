"""Names and limits that the feed provider, the case system and its portal expect."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A provider feed. The names of its account settings start with ``prefix``."""

    name: str
    envelope_key: str
    document_type: str
    prefix: str

    @property
    def login_settings(self) -> tuple[str, str]:
        """The names of the settings required to poll and acknowledge this feed."""
        return f"{self.prefix}_user", f"{self.prefix}_secret_ref"


PUBLICATIONS = Feed("publications", "Publicacoes", "Publicacao", "pub")
DISTRIBUTIONS = Feed("distributions", "Distribuicoes", "Distribuicao", "dist")

# The order in which a run relays the feeds.
FEEDS = (PUBLICATIONS, DISTRIBUTIONS)

# Settings required to run an account. A `_ref` holds a secret's name, never its value.
REQUIRED_SETTINGS = (
    "pub_user",
    "pub_secret_ref",
    "dist_user",
    "dist_secret_ref",
    "sink_url",
    "sink_token_ref",
)

# Required settings for posting documents (sink) and for polling and acknowledging (login).
SINK_SETTINGS = ("sink_url", "sink_token_ref")
LOGIN_SETTINGS = tuple(name for name in REQUIRED_SETTINGS if name not in SINK_SETTINGS)

# For these statuses, the response body is treated as an error message regardless of its content.
FAILED_FETCH_STATUSES = range(400, 600)

REQUEST_TIMEOUT_SECONDS = 30
MAX_IDS_PER_ACK = 50

# The case system's document schema: field names, in payload order, and their JSON types.
DOCUMENT_FIELDS = {
    "descricao": "string",
    "ativo": "boolean",
    "handlePasta": "integer",
    "tipoDocumento": "string",
    "dataDocumento": "string",
}

# The name of the insert-document operation in the case system's API spec.
INSERT_DOCUMENT = "ProcessoDocumentos_InserirDocumento"

# Maps column names to the ids of the hidden inputs that hold a portal page's state.
STATE_INPUTS = {
    "view_state": "__VIEWSTATE",
    "view_state_generator": "__VIEWSTATEGENERATOR",
    "event_validation": "__EVENTVALIDATION",
}

# The controls of the portal's login form.
LOGIN_BUTTON = "wesLogin$loginWes$LoginButton"
LOGIN_USER_FIELD = "wesLogin$loginWes$UserName"
LOGIN_PASSWORD_FIELD = "wesLogin$loginWes$Password"

# The portal's redirect targets for an expired session and a failed request.
LOGIN_PAGE = "/Login"
ERROR_PAGE = "/PrivateError.aspx"
